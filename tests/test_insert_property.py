"""Insert-if-absent and update precedence against plain Python, with null key cells."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kwledger import schema as S
from kwledger.operators import history as H

banks = st.sampled_from(["A", "B", None])
keywords = st.sampled_from(["gold card", "Gold Card", None])
months = st.sampled_from(["Jan", "Feb"])
key = st.tuples(banks, keywords, months)
update = st.tuples(key, st.sampled_from(["b1", "b2"]), st.sampled_from(["s1", "s2"]), st.integers(1, 3), st.one_of(st.none(), st.integers(0, 99)))


def _full_key(bank, kw, month):
    return (bank, "-", "Affluent", "-", "-", "-", "Cards", "-", kw, "sg", "EN", month, 2022)


def expected(updates, master_keys):
    best = {}
    for k, batch, sheet, row_no, vol in updates:
        rank = (batch, tuple(-ord(c) for c in sheet), -row_no)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, batch, sheet, vol)
    return {(k, b, s, v) for k, (_, b, s, v) in best.items() if k not in master_keys}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(updates=st.lists(update, max_size=10, unique_by=lambda u: (u[0], u[1], u[2], u[3])), master=st.lists(key, max_size=5, unique=True))
def test_new_rows_match_python(spark, updates, master):
    date = dt.date(2022, 1, 1)
    upd_schema = "batch string, sheet string, row_no long, " + ", ".join(f"{c} string" for c in S.KEY[:12]) + ", year long, date date, search_volume long"
    rows = [(b, s, r, *_full_key(*k), date, v) for k, b, s, r, v in updates]
    mst_schema = ", ".join(f"{c} string" for c in S.KEY[:12]) + ", year long"
    got = H.new_rows(
        spark.createDataFrame(rows, upd_schema),
        spark.createDataFrame([_full_key(*k) for k in master], mst_schema),
    ).collect()
    got = {((r["bank"], r["keywords"], r["month"]), r["batch"], r["sheet"], r["search_volume"]) for r in got}
    assert got == expected(updates, set(master))
