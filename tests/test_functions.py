import datetime as dt

from pyspark.sql import functions as F

from kwledger.functions import fold_keyword, header_month, header_period_ok, header_year, month_start, pack, parse_volume, unpack, utc_day


def test_parse_volume_accepts_whole_numbers_only(spark):
    cases = {
        "1200": (True, 1200),
        " 300": (True, 300),
        "1200.0": (True, 1200),
        "1.2E3": (True, 1200),
        "1,200": (False, None),
        "n/a": (False, None),
        "<10": (False, None),
        "12.5": (False, None),
        "": (True, None),
        "   ": (True, None),
        None: (True, None),
        "1E40": (False, None),
        "1200.0000001": (False, None),
        "0.0000001": (False, None),
        "1E-9": (False, None),
        "0E-9": (True, 0),
        "0.0": (True, 0),
        "-1200E-2": (True, -12),
        "1.25E1": (False, None),
        "1E99999999999": (False, None),
        "9223372036854775807": (True, 9223372036854775807),
        "9223372036854775808": (False, None),
        "007.": (True, 7),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (r["p"]["valid"], r["p"]["value"]) for r in df.select("t", parse_volume(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_header_period(spark):
    rows = [
        ("Search Volume (Oct 2026)", True, dt.date(2026, 10, 1)),
        ("Search volume (oct 2026)", True, dt.date(2026, 10, 1)),
        ("Search Volume (Average)", False, None),
        ("Search Volume (Okt 2026)", False, None),
        (None, False, None),
    ]
    df = spark.createDataFrame([(h,) for h, _, _ in rows], "h string")
    out = df.select(
        "h",
        header_period_ok(F.col("h")).alias("ok"),
        month_start(header_year(F.col("h")), header_month(F.col("h"))).alias("d"),
    ).collect()
    got = {r["h"]: (bool(r["ok"]), r["d"]) for r in out}
    assert got == {h: (ok, d) for h, ok, d in rows}


def test_fold_keyword_is_full_unicode_lower_case(spark):
    df = spark.createDataFrame([("İSTANBUL",), ("Priority Banking",), (None,)], "k string")
    got = [r[0] for r in df.select(fold_keyword("k")).collect()]
    assert got == ["İSTANBUL".lower(), "priority banking", None]


def test_utc_day_ignores_session_time_zone(spark):
    ts = dt.datetime(2026, 11, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
        assert df.select(utc_day(F.col("t"))).first()[0] == dt.date(2026, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_packed_columns_come_back_whole(spark):
    # Made up for the test: texts that hold the characters which part packed columns.
    texts = [None, "", "n", "a\x01b", "\x02n", "\x02a", "\x01", "\x02\x01\x02b", "kredit \u5361"]
    pairs = [(a, b) for a in texts for b in texts]
    packed = spark.createDataFrame(pairs, "a string, b string").select(pack(["a", "b"]).alias("p"))
    assert [tuple(r) for r in packed.select(*unpack("p", ["a", "b"])).collect()] == pairs
    assert packed.distinct().count() == len(pairs)
