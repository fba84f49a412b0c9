"""The feed merge against a plain-Python statement of its rule, on random rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kwledger.plans import refresh as R

from tests.helpers import build_inputs, primary_rows, secondary_rows, utc

HEADER = "Search Volume (Mar 2022)"
CATALOG = ("sg", ["Bank", "Segment", "Keywords Grouping", "Keywords", "Country", "Language"],
           [["A", "x", "g", "gold card", "sg", "EN"]])

keywords = st.sampled_from(["gold card", "Gold Card", "GOLD CARD", "loan", "Loan ", "İstanbul", None])
volumes = st.one_of(st.none(), st.integers(min_value=0, max_value=10_000).map(str))
feed = st.lists(st.tuples(keywords, volumes), max_size=8)


def expected_merge(primary, secondary):
    """Stack primary then secondary rows; the last row of each lower-cased keyword wins."""
    out = {}
    for source, rows in (("primary", primary), ("secondary", secondary or [])):
        for kw, vol in rows:
            key = kw.lower() if kw is not None else None
            out[key] = (None if vol is None else int(vol), source)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(primary=feed, secondary=st.one_of(st.none(), feed))
def test_merge_matches_rule(spark, primary, secondary):
    t0 = utc(2022, 4, 1)
    files = [(1, "b", "primary", "sg.xlsx", t0, primary_rows(HEADER, primary))]
    if secondary is not None:
        files.append((2, "b", "secondary", "sg.xlsx", t0, secondary_rows(secondary)))
    plan = R.prepare(build_inputs(spark, files, [CATALOG], []))
    got = {r["keywords"]: (r["search_volume"], r["source"]) for r in plan.merged.collect()}
    assert got == expected_merge(primary, secondary)
