"""The master as a Parquet table partitioned by year and month.

The table is append-only: an import writes it once, and every refresh appends
only the rows it inserts. Nothing is rewritten or deleted, so a retried or
repeated run is safe (it finds its rows present and appends nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger import schema as S

# A task writes the rows of so many months side by side, without sorting them by month first.
OPEN_MONTHS = "80"


def gathered(rows: DataFrame) -> DataFrame:
    """Rows dealt out by month, for rows that a join or grouping has scattered: else each task adds a file to each month.

    Adaptive execution splits a month that holds a large share of the rows across several writers and merges small ones.
    """
    return rows.hint("rebalance", "year", "month")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    # Columns the rows lack (lineage on imported history) are written as nulls.
    cols = [
        F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in S.MASTER_TABLE.fields
    ]
    conf, writers = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, OPEN_MONTHS)
    try:
        rows.select(*cols).write.mode(mode).partitionBy("year", "month").parquet(path)
    finally:
        conf.set(writers, before)


def write_master(rows: DataFrame, path: str) -> None:
    """Create the master table; fails if it already exists.

    Rows are written where they are, so that a long history is not shuffled; pass scattered ones through `gathered`.
    """
    _write(rows, path, "errorifexists")


def append_master(rows: DataFrame, path: str) -> None:
    """Append inserted rows to the master table."""
    _write(gathered(rows), path, "append")


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master with its declared schema; year stays bigint."""
    return spark.read.schema(S.MASTER_TABLE).parquet(path)


def master_view(table: DataFrame) -> DataFrame:
    """The master table in master column order, without row_no."""
    return table.select(*S.MASTER)
