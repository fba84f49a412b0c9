"""Edge and failure cases of the refresh, on small hand-built deliveries."""

from pyspark.sql import functions as F

from kwledger.operators import catalog as C
from kwledger.plans import feed_reports as FR
from kwledger.plans import refresh as R

from tests.helpers import SECONDARY_HEADER, build_inputs, primary_rows, secondary_rows, utc

HEADER = "Search Volume (Mar 2022)"
BASE = ["Bank", "Segment", "Keywords Grouping", "Keywords", "Country", "Language"]
T0 = utc(2022, 4, 1, 8)


def _catalog(sheet, header=BASE, extra=()):
    row = ["A", "Affluent", "Cards", "gold card", sheet, "EN"] + list(extra)
    return (sheet, header, [row, ["A", "Affluent", "Cards", "360", sheet, "EN"] + list(extra)])


def _reasons(plan):
    return sorted((r["sheet"], r["feed"], r["reason"]) for r in plan.rejected.collect())


def test_rejections_name_each_file(spark):
    files = [
        (1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "1")])),
        (2, "b", "primary", "xx.xlsx", T0, primary_rows(HEADER, [("gold card", "1")])),
        (3, "b", "primary", "in.xlsx", T0, primary_rows("Search Volume (Average)", [("gold card", "1")])),
        (4, "b", "primary", "my.xlsx", T0, [["Keywords", "a", "b"], ["gold card", "1", "2"]]),
        (5, "b", "secondary", "my.xlsx", T0, [["No.", "Keyword", "Market"]]),
        (6, "b", "primary", "hk.xlsx", T0, None),
    ]
    catalog = [_catalog(s) for s in ("sg", "in", "my", "hk")]
    plan = R.prepare(build_inputs(spark, files, catalog, []))
    assert _reasons(plan) == [
        ("hk", "primary", "no_keywords_worksheet"),
        ("hk", "primary", "too_few_columns"),
        ("in", "primary", "bad_period"),
        ("my", "primary", "too_few_columns"),
        ("my", "secondary", "too_few_columns"),
        ("xx", "primary", "sheet_not_in_catalog"),
    ]
    assert [r["sheet"] for r in plan.manifest.collect()] == ["sg"]


def test_export_worksheet_named_otherwise_is_rejected(spark):
    files = [(1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "1")]))]
    inputs = build_inputs(spark, files, [_catalog("sg")], [], worksheet="Export")
    assert _reasons(R.prepare(inputs)) == [("sg", "primary", "no_keywords_worksheet")]


def test_header_only_primary_gives_every_catalog_row_a_null_volume(spark):
    files = [(1, "b", "primary", "sg en.xlsx", T0, primary_rows(HEADER, []))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg en")], []))
    rows = sorted((r["sheet"], r["keywords"], r["search_volume"], r["month"]) for r in plan.enriched.collect())
    assert rows == [("sg en", "360", None, "Mar"), ("sg en", "gold card", None, "Mar")]


def test_no_secondary_file_passes_the_primary_through(spark):
    files = [(1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("Gold Card", "7"), ("360", "9"), ("NA", "3")]))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    merged = sorted((r["keywords"], r["search_volume"], r["source"]) for r in plan.merged.collect())
    # Numeric-looking and 'NA' keywords stay text.
    assert merged == [("360", 9, "primary"), ("gold card", 7, "primary"), ("na", 3, "primary")]


def test_secondary_only_sheet_yields_nothing(spark):
    files = [(1, "b", "secondary", "sg.xlsx", T0, secondary_rows([("gold card", "5")]))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    assert plan.merged.count() == 0 and plan.enriched.count() == 0
    assert plan.feed_rows.count() == 1


def test_quarantined_row_lets_an_earlier_row_win(spark):
    files = [(1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "1,200"), ("gold card", "n/a")]))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    assert sorted(r["volume_text"] for r in plan.quarantined.collect()) == ["1,200", "n/a"]
    files = [(1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "1.2E3"), ("gold card", "<10")]))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    assert [r["search_volume"] for r in plan.merged.collect()] == [1200]


def test_segment_name_defaults(spark):
    header = BASE + ["English Full Segment Name", "Local Full Segment Name", "Search Volume", "Notes"]
    extra = ["Affluent Banking", "Local Affluent", "123", "free text"]
    cells = build_inputs(spark, [], [_catalog("sg", header, extra)], []).catalog_cells
    std = C.catalog_rows(cells).first()
    legacy = C.catalog_rows(cells, legacy_defaults=True).first()
    assert (std["english_full_segment_name"], std["local_full_segment_specific_name"]) == ("Affluent Banking", "-")
    assert (legacy["english_full_segment_name"], legacy["local_full_segment_specific_name"]) == ("-", "-")
    both = BASE + ["English Full Segment Name", "English Full Segment Specific Name"]
    cells = build_inputs(spark, [], [_catalog("sg", both, ["Affluent Banking", "x"])], []).catalog_cells
    assert C.catalog_rows(cells, legacy_defaults=True).first()["english_full_segment_name"] == "Affluent Banking"


def test_blank_catalog_cells_stay_null_not_placeholder(spark):
    header = BASE + ["EN Translations"]
    cells = build_inputs(spark, [], [("sg", header, [["A", None, "Cards", "gold card", "sg", "EN"]])], []).catalog_cells
    row = C.catalog_rows(cells).first()
    assert row["segment"] is None and row["en_translations"] is None and row["local_bank_name"] == "-"


def test_secondary_header_is_not_checked_for_a_period(spark):
    files = [
        (1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "1")])),
        (2, "b", "secondary", "sg.xlsx", T0, [SECONDARY_HEADER, ["1", "gold card", "m", "d", "4"]]),
    ]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    assert plan.rejected.count() == 0
    assert [(r["search_volume"], r["source"]) for r in plan.merged.where(F.col("keywords") == "gold card").collect()] == [(4, "secondary")]


def test_catalog_worksheet_with_a_header_only(spark):
    """Its keywords are all orphans, and months without a file for it say so."""
    files = [
        (1, "b1", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "5")])),
        (2, "b2", "primary", "my.xlsx", T0, primary_rows(HEADER, [("gold card", "7")])),
    ]
    inputs = build_inputs(spark, files, [("sg", BASE, []), _catalog("my")], [])
    plan = R.prepare(inputs)
    assert [(r["sheet"], r["search_volume"]) for r in FR.orphan_feed_keywords(plan).collect()] == [("sg", 5)]
    volumes = {r["sheet"]: (r["matched_volume"], r["orphan_volume"]) for r in FR.feed_volume_reconciliation(plan).collect()}
    assert volumes == {"sg": (0, 5), "my": (7, 0)}
    status = {(r["batch"], r["sheet"]): r["status"] for r in FR.sheet_batch_status(plan, inputs.drop_files, ["b1", "b2"]).collect()}
    assert status == {("b1", "sg"): "primary_only", ("b1", "my"): "no_feed", ("b2", "sg"): "no_feed", ("b2", "my"): "primary_only"}


def test_one_batch_costs_its_own_rows(spark):
    """Copies are removed after the join with the batch's files, without whole cell arrays."""
    files = [(1, "b", "primary", "sg.xlsx", T0, primary_rows(HEADER, [("gold card", "5")]))]
    plan = R.prepare(build_inputs(spark, files, [_catalog("sg")], []))
    text = plan.rows._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate") < text.index("Join")
    assert "cells" not in text[text.index("Aggregate") : text.index("Project")]


def test_header_report_with_a_blank_header_cell(spark):
    catalog = [("sg", ["Bank", None, "Keywords", "Notes"], [["A", "x", "gold card", "n"]])]
    (row,) = C.catalog_header_report(build_inputs(spark, [], catalog, []).catalog_cells).collect()
    assert row["missing_required"] == ["Country", "Keywords Grouping", "Language", "Segment"]
    assert row["defaulted"] == sorted(C.S.OPTIONAL_HEADERS.values())
    assert (row["ignored"], row["data_rows"]) == (["Notes"], 1)
