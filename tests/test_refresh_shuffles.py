"""A refresh moves its short lists to the long tables, not the other way round."""

from kwledger.plans import refresh as R

from tests.helpers import build_inputs, primary_rows, utc


def test_feed_rows_are_not_shuffled_to_meet_their_files(spark, tmp_path):
    header = ["Keywords", "Bank", "Segment", "Keywords Grouping", "Country", "Language"]
    rows = lambda i: primary_rows("Search Volume (Oct 2026)", [(f"gold {i * 7919 + n * 104729}", str(n)) for n in range(100)])
    files = [(i, "2026-10", "primary", f"s{i}.xlsx", utc(2026, 10, 30), rows(i)) for i in range(60)]
    inputs = build_inputs(spark, files, [(f"s{i}", header, [["gold", "B", "-", "-", "SG", "EN"]]) for i in range(60)], [])
    # Feed rows are delivered as a table, whose size Spark knows.
    inputs.feed_cells.coalesce(1).write.parquet(f"{tmp_path}/feed_cells")
    inputs.feed_cells = spark.read.parquet(f"{tmp_path}/feed_cells")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20KB")
    try:
        decoded = R.prepare(inputs).rows
        joins = [line for line in decoded._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
        assert len(joins) == 1 and "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0], joins
        assert decoded.count() == 6000
    finally:
        spark.conf.set(limit, before)
