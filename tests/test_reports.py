"""The master's reports against rows worked out by hand.

One small master holds a gap in a series, two spellings of a month, a blank
volume, a row without a month, equal volumes and a keyword of two banks.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions.text import loose_form
from kwledger.plans import master_reports as M
from kwledger.plans.models import forecast_next_month, impute_missing_volumes

# country, bank, keyword, month, year, volume
ROWS = [
    ("SG", "A", "Gold Card", "Nov", 2021, 10),
    ("SG", "A", "Gold Card", "Dec", 2021, 40),
    ("SG", "A", "Gold Card", "jan", 2022, 100),
    ("SG", "A", "Gold Card", "Mar", 2022, 60),
    ("SG", "A", "Gold Card", "Dec", 2022, 0),
    ("SG", "A", "loan", "Mar", 2022, 60),
    ("SG", "A", "loan", None, 2022, 7),
    ("SG", "B", "gold card", "Mar", 2022, 80),
    ("SG", "B", "fx", "Mar", 2022, None),
    ("HK", "A", "loan", "Mar", 2022, 5),
]


@pytest.fixture(scope="module")
def master(spark):
    fixed = {"segment": "Affluent", "keywords_grouping": "Cards", "language": "EN"}
    rows = []
    for number, (country, bank, keyword, month, year, volume) in enumerate(ROWS):
        row = fixed | {"country": country, "bank": bank, "keywords": keyword, "month": month, "year": year}
        row |= {"row_no": number, "search_volume": volume, "date": dt.date(year, 1, 1)}
        rows.append(tuple(row.get(c) for c in S.IMPORTED))
    kinds = {"row_no": "long", "year": "long", "search_volume": "long", "date": "date"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in S.IMPORTED))


def found(report, *columns):
    return sorted((tuple(r) for r in report.select(*columns).collect()), key=repr)


def same(got, expected):
    assert got == sorted(expected, key=repr)


def of_gold_card(report):
    return report.where("bank = 'A' and keywords = 'Gold Card'")


def test_change_from_month_to_month(master):
    got = found(of_gold_card(M.keyword_month_over_month(master)), "month", "year", "prev_volume", "change", "pct_change")
    same(got, [
        ("Nov", 2021, None, None, None),
        ("Dec", 2021, 10, 30, 3.0),
        ("jan", 2022, 40, 60, 1.5),
        ("Mar", 2022, None, None, None),
        ("Dec", 2022, None, None, None),
    ])


def test_change_from_year_to_year(master):
    got = found(M.keyword_year_over_year(master).where("prev_year_volume is not null"), "keywords", "month", "year", "change", "pct_change")
    same(got, [("Gold Card", "Dec", 2022, -40, -1.0)])


def test_spikes_reach_three_times_the_month_before(master):
    same(found(M.volume_spikes(master), "keywords", "month", "prev_volume", "ratio"), [("Gold Card", "Dec", 10, 4.0)])


def test_three_month_mean_leaves_out_missing_months(master):
    got = found(of_gold_card(M.rolling_three_month_volume(master)), "month", "year", "avg_volume", "months_used")
    same(got, [("Nov", 2021, 10.0, 1), ("Dec", 2021, 25.0, 2), ("jan", 2022, 50.0, 3), ("Mar", 2022, 80.0, 2), ("Dec", 2022, 0.0, 1)])


def test_gaps_between_first_and_last_month(master):
    got = found(M.series_gaps(master), "keywords", "first_month", "last_month", "months_present", "months_missing")
    same(got, [("Gold Card", dt.date(2021, 11, 1), dt.date(2022, 12, 1), 5, 9)])


def test_first_month_and_first_volume(master):
    march = dt.date(2022, 3, 1)
    same(found(M.keyword_first_seen(master), "country", "keyword", "first_month", "first_volume_month"), [
        ("SG", "gold card", dt.date(2021, 11, 1), dt.date(2021, 11, 1)),
        ("SG", "loan", march, march),
        ("SG", "fx", march, None),
        ("HK", "loan", march, march),
    ])


def test_a_keyword_of_two_banks_counts_once_in_its_market(master):
    march = lambda report: report.where("month = 'Mar'")
    got = found(march(M.country_month_volume(master)), "country", "distinct_keywords", "total_volume")
    same(got, [("SG", 3, 140), ("HK", 1, 5)])
    got = found(march(M.top_keywords_by_country(master)), "country", "rank", "keyword", "volume")
    same(got, [("SG", 1, "gold card", 80), ("SG", 2, "loan", 60), ("HK", 1, "loan", 5)])
    got = found(march(M.keyword_grouping_volume(master)), "country", "distinct_keywords", "total_volume", "banks")
    same(got, [("SG", 3, 140, 2), ("HK", 1, 5, 1)])


def test_equal_volumes_share_a_rank(master):
    got = found(M.keyword_rank_within_bank(master).where("month = 'Mar'"), "country", "bank", "keywords", "rank")
    same(got, [("SG", "A", "Gold Card", 1), ("SG", "A", "loan", 1), ("SG", "B", "gold card", 1), ("HK", "A", "loan", 1)])


def test_shares_of_a_market(master):
    got = found(M.bank_share_of_search(master).where("year = 2022"), "country", "month", "bank", "bank_volume", "market_volume", "share")
    same(got, [
        ("SG", "jan", "A", 100, 100, 1.0),
        ("SG", "Mar", "A", 120, 200, 0.6),
        ("SG", "Mar", "B", 80, 200, 0.4),
        ("SG", "Dec", "A", 0, 0, None),
        ("SG", None, "A", 7, 7, 1.0),
        ("HK", "Mar", "A", 5, 5, 1.0),
    ])


def test_rollup_from_bank_to_all_markets(master):
    got = found(M.segment_rollup(master).where("month = 'Mar'"), "level", "country", "bank", "total_volume", "rows")
    same(got, [
        (3, "SG", "A", 120, 2), (3, "SG", "B", 80, 2), (3, "HK", "A", 5, 1),
        (2, "SG", None, 200, 4), (2, "HK", None, 5, 1),
        (1, "SG", None, 200, 4), (1, "HK", None, 5, 1),
        (0, None, None, 205, 5),
    ])


def test_totals_of_banks_and_months(master):
    got = found(M.volume_by_bank_month(master).where("bank = 'B'"), "total_volume", "keyword_rows", "null_volume_rows")
    same(got, [(80, 2, 1)])
    got = found(M.master_period_counts(master).where("month = 'Mar'"), "rows", "null_volumes", "total_volume", "distinct_countries")
    same(got, [(5, 1, 205, 2)])
    got = found(M.year_to_date_by_bank(master).where("year = 2021"), "month", "month_volume", "ytd_volume")
    same(got, [("Nov", 10, 10), ("Dec", 40, 50)])


def test_year_pivot_reads_months_in_any_case(master):
    got = found(of_gold_card(M.keyword_year_pivot(master, 2022)), "jan", "feb", "mar", "dec")
    same(got, [(100, None, 60, 0)])


def test_keywords_of_several_markets(master):
    got = found(M.cross_market_keywords(master), "keyword", "countries", "country_count", "total_volume")
    same(got, [("loan", ["HK", "SG"], 2, 72)])


def test_loose_form_joins_spellings(spark):
    texts = ["  Cafe\u0301 \u3000 Card\x1c", "CAF\u00c9\tcard", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(loose_form("t")).collect()
    assert [r[0] for r in rows] == ["cafe\u0301 card", "cafe\u0301 card", "", None]


@pytest.mark.parametrize("report", [M.keyword_year_over_year, M.descriptor_drift, forecast_next_month, impute_missing_volumes])
def test_a_series_is_shuffled_as_one_short_column(master, report):
    plan = report(master)._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert dealt_by and not [keys for keys in dealt_by if "bank#" in keys or "local_bank_name#" in keys]


def test_descriptions_with_nulls_are_told_apart(spark, master):
    spellings = master.where("keywords = 'loan' and country = 'SG' and month is not null")
    drifted = spellings.unionByName(spellings.withColumn("en_translations", F.lit(""))).unionByName(spellings.withColumn("en_translations", F.lit("-")))
    same(found(M.descriptor_drift(drifted), "bank", "keywords", "country", "language", "variants", "rows"), [("A", "loan", "SG", "EN", 3, 3)])
