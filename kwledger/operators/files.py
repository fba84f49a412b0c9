"""Which delivered files a run counts, and which it skips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.functions import utc_day


def is_counted(name: Column) -> Column:
    """Whether a run counts a file of this name."""
    return name.endswith(".xlsx") & ~name.startswith(".") & ~name.startswith("~$")


def counted_files(drop_files: DataFrame) -> DataFrame:
    """Feed workbooks a run counts, one row per listing row (works on streams too).

    A file counts when its name ends with '.xlsx' and starts with neither '.'
    nor '~$'. The sheet is the file name without '.xlsx', spaces kept.
    Columns: file_id, path, batch, feed, sheet, arrived_at.
    """
    return drop_files.where(is_counted(F.col("file_name"))).select(
        "file_id",
        "path",
        "batch",
        "feed",
        F.expr("left(file_name, char_length(file_name) - 5)").alias("sheet"),
        "arrived_at",
    )


def list_feed_files(drop_files: DataFrame) -> DataFrame:
    """Counted feed workbooks, a file listed twice counting once."""
    return counted_files(drop_files).dropDuplicates(["file_id"])


def skipped_files(drop_files: DataFrame) -> DataFrame:
    """Files in the drop folders a run leaves out, with the reason."""
    name = F.col("file_name")
    reason = (
        F.when(name.startswith("~$"), "lock_file")
        .when(name.startswith("."), "hidden_file")
        .otherwise("not_a_workbook")
    )
    return (
        drop_files.where(~is_counted(name))
        .dropDuplicates(["file_id"])
        .select("file_id", "batch", "feed", "path", reason.alias("reason"))
    )


def late_files(files: DataFrame) -> DataFrame:
    """Counted files that arrived on a later UTC day than the first of their batch.

    The first day per batch is a grouped minimum (partial per task) joined
    back, so a batch with very many files never sits in one window partition.
    """
    day = utc_day(F.col("arrived_at"))
    first = files.groupBy(F.col("batch").alias("first_batch")).agg(F.min(day).alias("first_day"))
    return (
        files.join(first, F.col("batch").eqNullSafe(F.col("first_batch")))
        .withColumn("days_late", F.datediff(day, F.col("first_day")))
        .where(F.col("days_late") >= 1)
        .select("file_id", "batch", "feed", "sheet", "arrived_at", F.col("days_late").cast("int"))
    )
