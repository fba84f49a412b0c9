"""Every job against its reference SQL, run in DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from kwledger import jobs
from kwledger.plans import reference_sql as RS

TABLES = ["drop_files", "feed_cells", "catalog_cells", "master_history"]

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(RS)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def _canon(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_canon(v) for v in r) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    res = _duck(folder).execute(getattr(RS, name.upper() + "_SQL"))
    cols = [d[0] for d in res.description]
    expected = [tuple(r[cols.index(c)] for c in df.columns) for r in res.fetchall()]
    assert _rows(got) == _rows(expected)


def test_every_reference_query_is_checked():
    assert len(CHECKED) >= 50


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, sf_small, name):
    _compare(spark, sf_small, name)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    _compare(spark, folder, name)
