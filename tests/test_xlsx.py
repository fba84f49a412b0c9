import io
import zipfile

import pytest

from kwledger import jobs
from kwledger import schema as S
from kwledger.session import new_run_dir
from kwledger.sources.master_table import read_master


def _hand_written_workbook():
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Sheet1" sheetId="2" r:id="rId7"/><sheet name="Keywords" sheetId="1" r:id="rId3"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId3" Target="worksheets/a.xml"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Keywords</t></si>'
                   '<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        z.writestr("xl/worksheets/b.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="D1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="B3" t="b"><v>1</v></c><c r="C3" t="str"><f>1+1</f><v>2</v></c>'
                   '<c r="E3"><v>1.5</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>only</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_refresh_from_files_equals_refresh_from_their_cells(spark, sf_small):
    """Each counted feed file is applied, and a second run on the same master appends nothing."""
    master = new_run_dir(spark, "files") + "/master"
    first = jobs.refresh_from_workbooks(spark, sf_small, master)
    recorded = read_master(spark, master)
    added = recorded.where("source_batch is not null")
    assert {r[0] for r in added.select("source_batch").distinct().collect()} == {"2027-01", "2027-02"}
    n = first.count()
    assert n == recorded.select(*S.KEY).distinct().count()
    assert jobs.refresh_from_workbooks(spark, sf_small, master).count() == n


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STRICT = "http://purl.oclc.org/ooxml/spreadsheetml/main"
STRICT_OFFICE = "http://purl.oclc.org/ooxml/officeDocument/relationships"


def _package(book, texts, sheets, ns=MAIN, rel=OFFICE, names=str):
    """A workbook whose parts have the given names. `sheets`: (name, kind, part, sheetData)."""
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    folder, name = book.rsplit("/", 1)
    rels = "".join(f'<Relationship Id="r{i}" Type="{rel}/{kind}" Target="{part}"/>' for i, (_, kind, part, _) in enumerate(sheets))
    tabs = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="r{i}"/>' for i, (n, *_) in enumerate(sheets))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="a" Type="{rel}/officeDocument" Target="/{book}"/></Relationships>')
        z.writestr(book, f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{tabs}</sheets></workbook>')
        z.writestr(f"{folder}/_rels/{name}.rels", f'<Relationships xmlns="{pkg}">{rels}<Relationship Id="t" Type="{rel}/sharedStrings" Target="{texts}"/></Relationships>')
        z.writestr(names(f"{folder}/{texts}"), f'<sst xmlns="{ns}"><si><t>first</t></si><si><r><t>a </t></r><r><t>run</t></r><rPh><t>aid</t></rPh></si></sst>')
        for _, kind, part, data in sheets:
            z.writestr(f"{folder}/{part}", f'<{kind} xmlns="{ns}"><sheetData>{data}</sheetData></{kind}>')
    return buf.getvalue()


UNNUMBERED = (
    '<row><c t="s"><v>0</v></c><c/><c t="s"><v>1</v></c></row><row/><row><c><v>7</v></c></row>'
    '<row r="9"><c r="C9"><v>1.50</v></c><c t="b"><v>1</v></c></row><row><c t="inlineStr"><is><t>end</t></is></c></row>'
)
