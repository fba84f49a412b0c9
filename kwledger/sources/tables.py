"""Read the four input tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kwledger import schema as S

TABLE_SCHEMAS = {
    "drop_files": S.DROP_FILES,
    "feed_cells": S.FEED_CELLS,
    "catalog_cells": S.CATALOG_CELLS,
    "master_history": S.MASTER_HISTORY,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The ledger's inputs: the drop listing, decoded feeds, catalog and history."""

    drop_files: DataFrame
    feed_cells: DataFrame
    catalog_cells: DataFrame
    master_history: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(*(read_table(spark, data_dir, n) for n in TABLE_SCHEMAS))
