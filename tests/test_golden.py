"""A hand-derived example covering the precedence rules of the refresh."""

import datetime as dt

from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.operators import history as H
from kwledger.plans import refresh as R

from tests.helpers import build_inputs, history_row, primary_rows, secondary_rows, utc

HEADER = "Search Volume (Mar 2022)"
CATALOG_HEADER = ["Bank", "Segment", "Keywords Grouping", "Keywords", "Country", "Language"]


def catalog_row(bank, keyword, country):
    return [bank, "Affluent", "Cards", keyword, country, "EN"]


def golden_inputs(spark):
    t0 = utc(2022, 4, 1, 8)
    sg_primary = primary_rows(
        HEADER,
        [
            ("Priority Banking", "100"),
            ("wealth loan", "200"),
            ("gold card", "300"),
            ("gold card", "310"),
            ("orphan term", "50"),
            ("fx account", "70"),
            (None, "5"),
        ],
    )
    hk_primary = primary_rows(HEADER, [("優先理財", "800"), ("優先理財", "900"), ("Premier", "20")])
    sg_secondary = secondary_rows([("priority banking", "150"), ("wealth loan", None), ("travel miles", "40")])
    my_secondary = secondary_rows([("akaun", "60")])
    files = [
        (1, "b1", "primary", "sg.xlsx", t0, sg_primary),
        (2, "b1", "primary", "hk.xlsx", t0, hk_primary),
        (3, "b1", "secondary", "sg.xlsx", t0, sg_secondary),
        (4, "b1", "secondary", "my.xlsx", t0, my_secondary),
        # Odd entries: a lock file, a hidden stale copy with rows, a repeated listing.
        (5, "b1", "primary", "~$sg.xlsx", t0, None),
        (6, "b1", "primary", ".sg.xlsx", t0, primary_rows(HEADER, [("gold card", "999")])),
        (1, "b1", "primary", "sg.xlsx", t0, None),
    ]
    catalog = [
        (
            "sg",
            CATALOG_HEADER,
            [
                catalog_row("A", "PRIORITY BANKING", "sg"),
                catalog_row("B", "priority banking", "sg"),
                catalog_row("A", "wealth loan", "sg"),
                catalog_row("A", "gold card", "sg"),
                catalog_row("A", "Gold Card", "sg"),
                catalog_row("A", "travel miles", "sg"),
                catalog_row("A", "no data", "sg"),
                catalog_row("A", "fx account", "sg"),
                catalog_row("A", None, "sg"),
            ],
        ),
        (
            "hk",
            CATALOG_HEADER + ["EN Translations"],
            [catalog_row("A", "優先理財", "hk") + ["priority banking"], catalog_row("A", "premier", "hk") + [None]],
        ),
        ("my", CATALOG_HEADER, [catalog_row("A", "akaun", "my")]),
    ]
    history = [
        history_row(2, "sg", "A", "fx account", "-", "Mar", 2022, 65),
        history_row(3, "sg", "A", "gold card", "-", "Feb", 2022, 280),
        history_row(4, "sg", "A", "gold card", "-", "Feb", 2022, 290),
        history_row(5, "sg", "A", "Travel Miles", "-", "Mar", 2022, 35),
        history_row(6, "hk", "A", "premier", None, "Mar", 2022, None),
    ]
    return build_inputs(spark, files, catalog, history)


EXPECTED = {
    ("sg", "A", "priority banking", "-", "Mar", 2022, 150),
    ("sg", "B", "priority banking", "-", "Mar", 2022, 150),
    ("sg", "A", "wealth loan", "-", "Mar", 2022, None),
    ("sg", "A", "gold card", "-", "Mar", 2022, 310),
    ("sg", "A", "travel miles", "-", "Mar", 2022, 40),
    ("sg", "A", "no data", "-", "Mar", 2022, None),
    ("sg", "A", None, "-", "Mar", 2022, 5),
    ("hk", "A", "優先理財", "priority banking", "Mar", 2022, 900),
    ("sg", "A", "fx account", "-", "Mar", 2022, 65),
    ("sg", "A", "gold card", "-", "Feb", 2022, 290),
    ("sg", "A", "Travel Miles", "-", "Mar", 2022, 35),
    ("hk", "A", "premier", None, "Mar", 2022, None),
}

COLS = ["country", "bank", "keywords", "en_translations", "month", "year", "search_volume"]


def test_golden_refresh_through_the_master_table(spark, tmp_path):
    inputs = golden_inputs(spark)
    master_path = str(tmp_path / "master")
    R.import_master_table(inputs, master_path)
    R.refresh(spark, inputs, master_path, str(tmp_path / "run"))
    from kwledger.sources import master_table as M

    master = M.master_view(M.read_master(spark, master_path))
    rows = master.select(*COLS, "date").collect()
    assert {tuple(r[c] for c in COLS) for r in rows} == EXPECTED
    assert len(rows) == len(EXPECTED)
    assert all(r["date"] == dt.date(r["year"], S.MONTHS.index(r["month"]) + 1, 1) for r in rows)


def test_golden_new_rows_plan_matches(spark):
    inputs = golden_inputs(spark)
    new = R.backfill_new_rows(inputs)
    got = {tuple(r) for r in new.select(*COLS).collect()}
    imported = {tuple(r) for r in H.import_master(inputs.master_history).select(*COLS).collect()}
    assert got | imported == EXPECTED
    assert not got & imported


def test_golden_rejections_and_skips(spark):
    inputs = golden_inputs(spark)
    plan = R.prepare(inputs)
    assert plan.rejected.count() == 0
    assert sorted(r["sheet"] for r in plan.manifest.collect()) == ["hk", "sg"]
    merged = {(r["sheet"], r["keywords"]): (r["search_volume"], r["source"]) for r in plan.merged.collect()}
    assert merged[("sg", "gold card")] == (310, "primary")
    assert merged[("sg", "wealth loan")] == (None, "secondary")
    assert ("my", "akaun") not in merged
    # my.xlsx is a valid secondary file: its rows are decoded, and only the merge ignores them.
    assert plan.feed_rows.where(F.col("row_no") == 2).count() == 4
