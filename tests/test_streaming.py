"""Streaming jobs survive a restart: no listing row is applied twice or skipped."""


from pyspark.sql import functions as F

from kwledger import jobs
from kwledger.functions import utc_day
from kwledger.operators.files import list_feed_files
from kwledger.plans import refresh as R
from kwledger.sources import master_table as M
from kwledger.sources.tables import Inputs
from kwledger.streaming import drops as ST


def _land(inputs, landing, days):
    part = inputs.drop_files.where(utc_day(F.col("arrived_at")).isin(days))
    part.coalesce(1).write.mode("append").parquet(landing)


def test_incremental_refresh_restart_equals_one_pass(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    day = utc_day(F.col("arrived_at"))
    days = sorted(r[0] for r in inputs.drop_files.select(day).distinct().collect())
    split = days[len(days) // 2]
    landing = str(tmp_path / "landing")
    restarted = str(tmp_path / "restarted")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    R.import_master_table(inputs, restarted)

    def run(before_day=None):
        ST.start_incremental_refresh(
            ST.read_drop_stream(spark, landing), inputs, restarted, state, ckpt, before_day
        ).awaitTermination()

    # First landing: the days before `split` and part of `split`'s files; that
    # day is not over yet at the first run, so it must wait for the rest.
    first = (day < F.lit(split)) | ((day == F.lit(split)) & (F.col("file_id") % 2 == 0))
    inputs.drop_files.where(first).coalesce(1).write.mode("append").parquet(landing)
    run(before_day=split)
    applied = spark.read.parquet(f"{state}/applied_files")
    assert applied.where(F.col("delivery") >= F.lit(split)).count() == 0
    assert spark.read.parquet(f"{state}/received_files").where(F.col("delivery") == F.lit(split)).count() > 0
    # Second landing: the rest, plus one listing row again (a file listed twice).
    rest = inputs.drop_files.where(~first).unionByName(inputs.drop_files.where(first).limit(1))
    rest.coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    ST.apply_complete_deliveries(spark, inputs, restarted, state, ST.cutoff_day())

    one_pass = str(tmp_path / "one_pass")
    R.import_master_table(inputs, one_pass)
    files = list_feed_files(inputs.drop_files).withColumn("delivery", day)
    R.refresh(spark, inputs, one_pass, str(tmp_path / "run"), files=files, unit=("delivery", "batch"))

    def rows(path):
        return sorted((tuple(r) for r in M.master_view(M.read_master(spark, path)).collect()), key=repr)

    assert rows(restarted) == rows(one_pass)


def test_validation_log_and_arrivals_restart(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    days = sorted(r[0] for r in inputs.drop_files.select(utc_day(F.col("arrived_at"))).distinct().collect())
    landing = str(tmp_path / "landing")
    log, summary = str(tmp_path / "log"), str(tmp_path / "summary")
    # The newest files land first, and the first days land twice.
    for chunk in (days[2:], days[:2], days[:1]):
        _land(inputs, landing, chunk)
        ST.start_validation_log(
            ST.read_drop_stream(spark, landing), inputs.feed_cells, inputs.catalog_cells, log, str(tmp_path / "c1")
        ).awaitTermination()
        ST.start_batch_arrivals(ST.read_drop_stream(spark, landing), summary, str(tmp_path / "c2")).awaitTermination()
    plan = R.prepare(inputs)
    expected = sorted((r["file_id"], r["reason"]) for r in plan.rejected.collect())
    got = sorted((r["file_id"], r["reason"]) for r in ST.read_validation_log(spark, log).collect())
    assert got == expected
    files = plan.files.groupBy("batch").count().collect()
    arrived = spark.read.parquet(summary).groupBy("batch").agg(F.sum("files").alias("n")).collect()
    assert {r["batch"]: r["count"] for r in files} == {r["batch"]: r["n"] for r in arrived}


def test_listing_written_as_a_folder_with_very_old_files(spark, sf_small, tmp_path):
    """The registered streams give the same for a folder of part files, and no file is too old or too new."""
    inputs = Inputs.load(spark, sf_small)
    for name in ("feed_cells", "catalog_cells", "master_history"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    shift = F.when(F.col("batch") == "2026-09", F.expr("interval 900 days")).otherwise(F.expr("interval -900 days"))
    moved = inputs.drop_files.withColumn("arrived_at", F.col("arrived_at") - shift)
    moved.repartition(3).write.parquet(str(tmp_path / "drop_files.parquet"))
    folder = str(tmp_path)
    counted = list_feed_files(moved).count()
    assert jobs.stream_batch_arrivals(spark, folder).agg(F.sum("files")).first()[0] == counted
    key = lambda df: sorted((r["file_id"], r["reason"]) for r in df.collect())
    assert key(jobs.stream_validation_log(spark, folder)) == key(jobs.validate_inputs(spark, sf_small))
    assert jobs.incremental_refresh(spark, folder).count() == jobs.incremental_refresh(spark, sf_small).count()
