"""Estimates and approximate summaries against brute-force versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from kwledger import jobs
from kwledger import schema as S
from kwledger.functions.columns import month_index
from kwledger.operators.graph import connected_components
from kwledger.operators import history as H
from kwledger.plans import master_reports as MR
from kwledger.plans import models as ML
from kwledger.plans import refresh as R
from kwledger.sources.tables import Inputs


def _master(spark, rows):
    """rows: (keywords, bank, year, month, volume); other descriptors constant."""
    data = []
    for i, (kw, bank, year, month, vol) in enumerate(rows):
        date = dt.date(year, S.MONTHS.index(month) + 1, 1) if month in S.MONTHS else None
        data.append((i, bank, "-", "Affluent", "-", "-", "-", "Cards", "-", kw, "sg", "EN", month, year, date, vol, None))
    schema = "row_no long, " + ", ".join(f"{c} string" for c in S.KEY[:12]) + ", year long, date date, search_volume long, remarks string"
    return spark.createDataFrame(data, schema)


def test_forecast_matches_weighted_least_squares(spark):
    series = [("gold card", "A", 2025, m, 100 + 10 * i + (5 if i % 2 else 0)) for i, m in enumerate(S.MONTHS)]
    series += [("gold card", "A", 2026, "Jan", None), ("gold card", "A", 2020, "Jan", 5000)]
    series += [("new card", "A", 2026, "Mar", 40), ("new card", "A", 2026, "Mar", 60)]
    series += [("old card", "A", 2025, "Dec", 70), ("undated", "A", 2026, None, 7)]
    got = {r["keywords"]: r for r in ML.forecast_next_month(_master(spark, series)).collect()}
    # The master's latest month is Mar 2026 (x = 0).
    xs = np.array([i - 14 for i in range(12)] + [-74], dtype=float)
    ys = np.array([100 + 10 * i + (5 if i % 2 else 0) for i in range(12)] + [5000], dtype=float)
    slope, level = np.polyfit(xs, ys, 1, w=np.sqrt(0.5 ** (-xs / 12)))
    g = got["gold card"]
    assert g["last_month"] == dt.date(2026, 1, 1)
    assert {r["forecast_month"] for r in got.values()} == {dt.date(2026, 4, 1)}
    assert math.isclose(g["forecast_volume"], max(level, 0.0), rel_tol=1e-9)
    assert g["history_months"] == 13
    trended = {r["keywords"]: r for r in ML.forecast_next_month(_master(spark, series), damping=0.5).collect()}
    assert math.isclose(trended["gold card"]["forecast_volume"], max(level + 0.5 * slope, 0), rel_tol=1e-9)
    assert (got["new card"]["method"], got["new card"]["forecast_volume"]) == ("recent_mean", 50.0)
    assert (got["old card"]["method"], got["old card"]["forecast_volume"]) == ("retired", None)
    assert "undated" not in got


def test_forecast_beats_the_last_value(spark, sf_mid):
    """Each series' latest month is held out and forecast from the months before it."""
    master = jobs._master(spark, sf_mid).withColumn("i", month_index(F.col("year"), F.col("month")))
    last = master.agg(F.max("i")).first()[0]
    actual = master.where((F.col("i") == last) & F.col("search_volume").isNotNull())
    before = master.where(F.col("i") < last)
    forecast = ML.forecast_next_month(before.drop("i"))
    naive = before.groupBy(*S.SERIES).agg(F.max_by("search_volume", F.when(F.col("search_volume").isNotNull(), F.col("i"))).alias("naive"))
    held = actual.select(*S.SERIES, "search_volume").join(forecast, S.SERIES).join(naive, S.SERIES)
    error = lambda c: F.avg(F.abs(F.log1p(c) - F.log1p("search_volume")))
    ours, theirs, n = held.where("forecast_volume is not null and naive is not null").agg(
        error("forecast_volume"), error("naive"), F.count("*")
    ).first()
    assert n > 100 and ours < theirs


def test_imputation_uses_dated_anchors_only(spark):
    rows = [
        ("gold card", "A", 2025, "Oct", 100), ("gold card", "A", 2025, "oct", None), ("gold card", "A", 2025, "OCT", 300),
        ("gold card", "B", 2025, None, 900), ("gold card", "B", 2025, "Nov", None), ("gold card", "B", 2025, None, None),
    ]
    got = [(r["bank"], r["month"], r["imputed_volume"], r["method"]) for r in ML.impute_missing_volumes(_master(spark, rows)).collect()]
    assert len(got) == 3
    for bank, month, value, method in got:
        assert (value is None) == (method == "no_evidence")
        assert method != "interpolated" or bank == "A"


def test_imputation_interpolates_then_falls_back(spark):
    rows = [
        ("gold card", "A", 2025, "Jan", 100),
        ("gold card", "A", 2025, "Feb", None),
        ("gold card", "A", 2025, "Mar", None),
        ("gold card", "A", 2025, "Apr", 400),
        ("gold card", "A", 2025, "May", None),
        ("gold card", "B", 2025, "Jun", 70),
        ("gold card", "C", 2025, "Jun", 90),
        ("gold card", "D", 2025, "Jun", None),
        ("lone term", "E", 2025, "Jun", None),
    ]
    got = {(r["bank"], r["month"]): (r["imputed_volume"], r["method"]) for r in ML.impute_missing_volumes(_master(spark, rows)).collect()}
    assert got[("A", "Feb")] == (200, "interpolated")
    assert got[("A", "Mar")] == (300, "interpolated")
    assert got[("A", "May")] == (400, "carried_forward")
    assert got[("D", "Jun")][1] == "same_keyword_in_market" and got[("D", "Jun")][0] in (70, 90)
    assert got[("E", "Jun")][1] == "keyword_group_in_market"


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, the worst case for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["cluster"] for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(edges, nodes)


def test_grouping_suggestions_hold_out_accuracy(spark, sf_mid):
    catalog = R.prepare(Inputs.load(spark, sf_mid)).catalog.where("keywords is not null and keywords_grouping is not null")
    train, test = catalog.randomSplit([0.8, 0.2], seed=11)
    pred = ML.suggest_grouping(ML.train_grouping_model(train), test.select("sheet", "keywords"))
    truth = test.select("sheet", F.col("keywords").alias("k"), "keywords_grouping")
    joined = truth.join(pred, (truth["sheet"] == pred["sheet"]) & (truth["k"] == pred["keywords"]))
    accuracy = joined.select(F.avg((F.col("keywords_grouping") == F.col("suggested_grouping")).cast("double"))).first()[0]
    assert accuracy >= 0.70


def test_approximate_summaries_within_tolerance(spark, sf_mid):
    master = H.import_master(Inputs.load(spark, sf_mid).master_history)
    pdf = master.select("country", "year", "month", "keywords", "search_volume").toPandas()
    pdf["kw"] = pdf["keywords"].str.lower()
    exact = pdf.dropna(subset=["kw"]).groupby(["country", "year", "month"], dropna=False)["kw"].nunique()
    est = {(r["country"], r["year"], r["month"]): r["estimate"] for r in MR.approx_distinct_keywords(master).collect()}
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
    vols = pdf.dropna(subset=["search_volume"])
    quant = {r["country"]: r for r in MR.approx_volume_quantiles(master).collect()}
    for country, grp in vols.groupby("country", dropna=False):
        values = np.sort(grp["search_volume"].to_numpy())
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_q = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(quant[country][col] - exact_q) <= 0.1 * abs(exact_q)
    heavy = {(r["country"], r["keyword"]): r["share"] for r in MR.heavy_keywords(master).collect()}
    kv = vols.dropna(subset=["kw"]).groupby(["country", "kw"])["search_volume"].sum()
    totals = kv.groupby(level=0).sum()
    for (country, kw), v in kv.items():
        share = v / totals[country]
        if share >= 0.01:
            assert abs(heavy[(country, kw)] - share) <= 0.05 * share
        elif share < 0.009:
            assert (country, kw) not in heavy


def test_sample_size_per_country(spark, sf_mid):
    master = H.import_master(Inputs.load(spark, sf_mid).master_history)
    n = {r["country"]: r["count"] for r in master.groupBy("country").count().collect()}
    got = {r["country"]: r["count"] for r in MR.sample_master(master, 0.01).groupBy("country").count().collect()}
    for country, total in n.items():
        expected = total * 0.01
        assert abs(got.get(country, 0) - expected) <= 4 * math.sqrt(expected) + 1
