"""Upkeep of a recorded master: descriptions restated, figures corrected, batches withdrawn, files gathered.

Recorded rows are never rewritten in place. Alignment, withdrawal and compaction give a new table, and corrections
go to a log of replaced figures that readers lay over the recorded ones.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword
from kwledger.operators import history as H
from kwledger.plans.refresh import Prepared, import_master_table, touched_periods, withdrawn_batches
from kwledger.session import path_exists
from kwledger.sources import master_table as M
from kwledger.sources.tables import Inputs

# A master row and a catalog row speak of the same keyword if these and the lower-cased keyword are equal.
MATCHED = ["bank", "segment", "country", "language"]


def restate(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of history or of updates in the catalog's descriptions.

    Of several matching catalog rows the one from the greatest sheet, then the
    highest row, describes the keyword. Rows without a match stay as they are.
    """
    described = (
        catalog.withColumn("keywords", fold_keyword("keywords"))
        .groupBy(*[F.col(c).alias(f"c_{c}") for c in [*MATCHED, "keywords"]])
        .agg(F.max(F.struct("sheet", "row_no", *S.SERIES)).alias("found"))
    )
    same = fold_keyword("keywords").eqNullSafe(F.col("c_keywords"))
    for c in MATCHED:
        same = same & F.col(c).eqNullSafe(F.col(f"c_{c}"))
    restated = {c: F.when(F.col("found").isNotNull(), F.col(f"found.{c}")).otherwise(F.col(c)) for c in S.SERIES}
    return rows.join(described, same, "left").select(*[restated.get(c, F.col(c)).alias(c) for c in rows.columns])


def align_to_catalog(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """The imported master in the catalog's descriptions, one row per key.

    Rows that come to share a key collapse to the latest, so the history is
    restated first and deduplicated once.
    """
    return H.import_master(restate(history.select(*S.IMPORTED), catalog))


def write_aligned_master(inputs: Inputs, catalog: DataFrame, staged_path: str, master_path: str) -> None:
    """Write the rows of `align_to_catalog` as a master table.

    The restated history is staged, as the import reads it more than once.
    """
    restate(inputs.master_history.select(*S.IMPORTED), catalog).write.parquet(staged_path)
    staged = catalog.sparkSession.read.schema(S.MASTER_HISTORY).parquet(staged_path)
    import_master_table(replace(inputs, master_history=staged), master_path)


def latest_figures(updates: DataFrame) -> DataFrame:
    """The figure that counts for each delivered key: the greatest batch's, then the greatest sheet's; blanks never count."""
    latest = (
        H.packed_keys(updates.where(F.col("search_volume").isNotNull()))
        .groupBy("_key")
        .agg(F.max(F.struct("batch", "sheet", "search_volume")).alias("latest"))
        .select("_key", "latest.*")
    )
    return H.whole_keys(latest, [*S.KEY, "batch", "sheet", "search_volume"])


def corrected_master(spark: SparkSession, master_path: str, log_path: str) -> DataFrame:
    """The master table with the newest logged figure in place of each replaced one."""
    master = M.read_master(spark, master_path)
    if not path_exists(spark, log_path):
        return master
    log = spark.read.parquet(log_path)
    newest = H.packed_keys(log, "applied_at", "new_volume").groupBy("_key").agg(F.max(F.struct("applied_at", "new_volume")).alias("newest"))
    # Only months with a logged figure meet the log, so all others are read without a shuffle.
    logged = F.coalesce(H.periods_filter(touched_periods(log)), F.lit(False))
    figures = (
        H.packed_keys(master.where(logged))
        .join(newest, "_key", "left")
        .withColumn("search_volume", F.coalesce("newest.new_volume", "search_volume"))
    )
    return master.where(~logged).unionAll(H.whole_keys(figures, master.columns))


def apply_corrections(spark: SparkSession, plan: Prepared, master_path: str, log_path: str) -> DataFrame:
    """Log every delivered figure that differs from the master's and return the corrected master.

    Only the months that the deliveries report are compared. A figure that the
    log already holds no longer differs, so a repeated run logs nothing, and a
    run that fails leaves master and log as they were.
    """
    recorded = corrected_master(spark, master_path, log_path).where(H.periods_filter(touched_periods(plan.manifest)))
    H.blocked_corrections(latest_figures(plan.updates), recorded).select(
        *S.KEY,
        F.col("recorded_volume").alias("old_volume"),
        F.col("offered_volume").alias("new_volume"),
        "batch",
        "sheet",
        F.current_timestamp().alias("applied_at"),
    ).write.mode("append").parquet(log_path)
    return corrected_master(spark, master_path, log_path)


def withdraw_batch(spark: SparkSession, plan: Prepared, master_path: str, batch: str, new_path: str) -> None:
    """Write the master as it would be if `batch` had never been delivered, as a new table.

    `plan` covers all delivered batches. The rows that the batch inserted go to `<new_path>-withdrawn`. Where
    other batches delivered the same key, the one that would have inserted it does. A
    refresh of the new table leaves the withdrawn batch out (`refresh.withdrawn_batches`).
    """
    master = M.read_master(spark, master_path)
    removed = f"{new_path}-withdrawn"
    mine = F.coalesce(F.col("source_batch") == batch, F.lit(False))
    earlier = f"{master_path}-withdrawn"
    if path_exists(spark, earlier):
        spark.read.parquet(earlier).write.parquet(removed)
    master.where(mine).withColumn("withdrawn_batch", F.lit(batch)).write.mode("append").parquet(removed)
    # A row without a source marks the batch as withdrawn, even if it had inserted nothing.
    marker = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.MASTER_TABLE.fields], F.lit(batch).alias("withdrawn_batch")
    )
    others = plan.updates.where(~F.col("batch").isin(batch, *withdrawn_batches(spark, master_path)))
    replaced = H.as_master_rows(H.pick_updates(H.recorded_rows(others, master.where(mine)), plan.unit))
    M.write_master(master.where(~mine).unionByName(M.gathered(replaced), allowMissingColumns=True), new_path)
    marker.write.mode("append").parquet(removed)


ROWS_PER_FILE = 1_000_000


def compact_master(spark: SparkSession, master_path: str, new_path: str) -> None:
    """Write the master table anew with one file for each month, and one more for every full million of rows.

    The files of a month are read one after another by as many tasks as it gets new files, so no row is shuffled.
    """
    master = M.read_master(spark, master_path)
    # One row for each month of the table.
    months = master.groupBy("year", "month").count().collect()
    parts = [master.where(H.periods_filter([(year, month)])).coalesce(1 + n // ROWS_PER_FILE) for year, month, n in months]
    M.write_master(reduce(DataFrame.unionAll, parts, master.limit(0)), new_path)
