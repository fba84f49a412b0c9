"""Streaming jobs that consume the drop-folder listing as files land.

The listing (one row per file seen, in arrival order) is read with Structured
Streaming from Parquet files in a landing folder. Each job keeps a checkpoint,
so a restart resumes after the last committed micro-batch: no listing file is
read twice or skipped. Triggers take everything available; nothing caps the
files per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwledger import schema as S
from kwledger.functions import header_month, header_year, utc_day
from kwledger.operators import feeds as FD
from kwledger.operators import history as H
from kwledger.operators.files import counted_files, list_feed_files
from kwledger.plans import refresh as R
from kwledger.session import path_exists
from kwledger.sources import master_table as M
from kwledger.sources.tables import Inputs

def read_drop_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The drop-folder listing as a stream of the Parquet files that `landing` names: a folder or a pattern."""
    return spark.readStream.schema(S.DROP_FILES).parquet(landing)


def _dedupe(files: DataFrame) -> DataFrame:
    # One small state row for each file ever listed; without a watermark no file is too late to count.
    return files.dropDuplicates(["file_id"])


def start_validation_log(
    drops: DataFrame,
    feed_cells: DataFrame,
    catalog_cells: DataFrame,
    log_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Check each counted file once, as it lands, and log its failed checks.

    Each trigger checks only the files that landed in it: the decoded rows are
    semi-joined to them before the per-file facts are aggregated. A
    trigger's log rows go to their own `epoch=<id>` folder, overwritten if the
    trigger is replayed after a failure, so no log row is written twice.
    Read the log with `read_validation_log`.
    """
    files = _dedupe(counted_files(drops))

    def log_batch(landed: DataFrame, epoch_id: int) -> None:
        cells = feed_cells.join(landed.select("file_id"), "file_id", "left_semi")
        checked = FD.check_files(landed, cells, catalog_cells)
        rows = checked.select(
            "file_id", "batch", "feed", "sheet", "path", F.explode("reasons").alias("reason"), "arrived_at"
        )
        rows.write.mode("overwrite").parquet(f"{log_path}/epoch={epoch_id}")

    return (
        files.writeStream.foreachBatch(log_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_validation_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The accumulated validation log: one row per failed check per rejected file."""
    schema = "file_id bigint, batch string, feed string, sheet string, path string, reason string, arrived_at timestamp"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(log_path).select(*[c.split()[0] for c in schema.split(", ")])


def start_batch_arrivals(drops: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Running counts of arrived files per batch and UTC arrival day.

    A streaming aggregation keeps one state row per batch and day; each
    micro-batch replaces the small summary table with the complete result.
    """
    files = _dedupe(counted_files(drops))
    summary = files.groupBy("batch", utc_day(F.col("arrived_at")).alias("arrival_date")).agg(
        F.count("*").alias("files"),
        F.sum((F.col("feed") == "primary").cast("long")).alias("primary_files"),
        F.sum((F.col("feed") == "secondary").cast("long")).alias("secondary_files"),
        F.size(F.collect_set("sheet")).cast("long").alias("sheets"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        summary.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def apply_complete_deliveries(
    spark: SparkSession, inputs: Inputs, master_path: str, state_dir: str, before_day=None
) -> int:
    """Apply every received delivery once, or only those of UTC days before `before_day`.

    A delivery is all files that arrived on one UTC day. Days are applied in
    order, each batch with only that day's files. Returns the number of files
    applied. Safe to repeat: applied files are logged, and the master append
    is insert-if-absent, so a replay after a failure inserts nothing twice.
    """
    received_path, applied_path = f"{state_dir}/received_files", f"{state_dir}/applied_files"
    if not path_exists(spark, received_path):
        return 0
    due = spark.read.parquet(received_path)
    if before_day is not None:
        due = due.where(F.col("delivery") < F.lit(before_day))
    if path_exists(spark, applied_path):
        due = due.join(spark.read.parquet(applied_path).select("file_id"), "file_id", "left_anti")
    if due.isEmpty():
        return 0
    run_dir = f"{state_dir}/runs/{uuid.uuid4().hex[:12]}"
    due.write.parquet(f"{run_dir}/files")
    files = spark.read.parquet(f"{run_dir}/files")
    plan = R.prepare(inputs, files=files, unit=("delivery", "batch"))
    R.refresh(spark, inputs, master_path, run_dir, plan=plan)
    outcomes = _file_outcomes(spark, plan, run_dir)
    # Logged before the files count as applied: a run that fails in between is repeated and logs the same again.
    _log_runs(spark, outcomes, master_path, state_dir)
    outcomes.write.mode("append").parquet(applied_path)
    return files.count()


def _file_outcomes(spark: SparkSession, plan: R.Prepared, run_dir: str) -> DataFrame:
    """Each file of a run with its delivery and batch, whether it was rejected, its quarantined rows and the month it reports."""
    header = F.when((F.col("feed") == "primary") & (F.size("reasons") == 0), F.col("volume_header"))
    rejected = spark.read.parquet(f"{run_dir}/rejected_files").select("file_id").distinct().withColumn("rejected", F.lit(1))
    quarantined = spark.read.parquet(f"{run_dir}/quarantined_rows").groupBy("file_id").agg(F.count("*").alias("quarantined"))
    return (
        plan.checked.select("file_id", "delivery", "batch", header_year(header).alias("year"), header_month(header).alias("month"))
        .join(rejected, "file_id", "left")
        .join(quarantined, "file_id", "left")
        .fillna(0, ["rejected", "quarantined"])
    )


def _log_runs(spark: SparkSession, outcomes: DataFrame, master_path: str, state_dir: str) -> None:
    """Append the totals of the deliveries that `outcomes` covers, with their files of earlier runs."""
    days = outcomes.select("delivery").distinct()
    files, applied_path = outcomes, f"{state_dir}/applied_files"
    if path_exists(spark, applied_path):
        files = files.unionByName(spark.read.parquet(applied_path).join(days, "delivery", "left_semi"))
    # The days' rows all lie in the months that their files report.
    months = R.touched_periods(files.where(F.col("month").isNotNull()))
    inserted = (
        M.read_master(spark, master_path)
        .where(H.periods_filter(months) & F.col("source_delivery").isNotNull())
        .groupBy(F.col("source_delivery").alias("delivery"))
        .agg(F.count("*").alias("inserted_rows"))
    )
    totals = files.groupBy("delivery").agg(
        F.array_sort(F.collect_set("batch")).alias("batches"),
        F.count("*").alias("counted_files"),
        F.sum("rejected").alias("rejected_files"),
        F.sum("quarantined").alias("quarantined_rows"),
    )
    totals.join(inserted, "delivery", "left").fillna(0, ["inserted_rows"]).withColumnRenamed("delivery", "run_date").withColumn(
        "logged_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{state_dir}/run_log")


RUN_LOG = "run_date date, batches array<string>, counted_files long, rejected_files long, quarantined_rows long, inserted_rows long"


def read_run_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per daily run: its batches, files, quarantined and inserted rows, as last logged."""
    if not path_exists(spark, f"{state_dir}/run_log"):
        return spark.createDataFrame([], RUN_LOG)
    log = spark.read.parquet(f"{state_dir}/run_log")
    totals = [c.split()[0] for c in RUN_LOG.split(", ")[1:]]
    last = log.groupBy("run_date").agg(F.max(F.struct("logged_at", *totals)).alias("last"))
    return last.select("run_date", *[f"last.{c}" for c in totals])


def start_incremental_refresh(
    drops: DataFrame,
    inputs: Inputs,
    master_path: str,
    state_dir: str,
    checkpoint: str,
    before_day=None,
) -> StreamingQuery:
    """Keep the master current as deliveries land.

    Every trigger appends the newly listed counted files (each file once, even
    if listed again later) to a received-files table, then applies the
    deliveries that are complete: all files that arrived on a UTC day before
    `before_day` (by default the run's current UTC date). So a delivery is
    always applied whole, even when its files are listed across several
    triggers, and a backlog of days is applied day by day in one run. Call
    `apply_complete_deliveries` after the query ends to apply days that
    completed without new files arriving.
    """
    spark = drops.sparkSession
    received_path = f"{state_dir}/received_files"

    def receive(batch: DataFrame, epoch_id: int) -> None:
        files = list_feed_files(batch).withColumn("delivery", utc_day(F.col("arrived_at")))
        if path_exists(spark, received_path):
            files = files.join(spark.read.parquet(received_path).select("file_id"), "file_id", "left_anti")
        files.write.mode("append").parquet(received_path)
        apply_complete_deliveries(spark, inputs, master_path, state_dir, cutoff_day(before_day))

    return (
        drops.writeStream.foreachBatch(receive)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cutoff_day(before_day=None):
    """The first UTC day not yet complete: `before_day`, or today in UTC."""
    import datetime as dt

    return before_day or dt.datetime.now(dt.timezone.utc).date()
