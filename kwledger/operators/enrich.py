"""Join the catalog to merged volumes, producing update rows in the master layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword
from kwledger.operators.feeds import UNIT


def enrich_with_row_no(
    catalog: DataFrame, manifest: DataFrame, merged: DataFrame, unit=UNIT
) -> DataFrame:
    """Update rows before equal rows collapse; keeps the catalog row_no for precedence.

    Every catalog row of a sheet that has a manifest row yields one update per
    batch, dated by the manifest; its volume comes from the merged feed row of
    the same batch, sheet and lower-cased keyword (null matching null), else
    null. The manifest holds one row per primary file, so the sheet join stays
    small; the keyword join is an equi-join that AQE may broadcast or split.
    """
    keys = [*unit, "sheet"]
    cat = catalog.withColumn("keywords", fold_keyword("keywords"))
    dated = cat.join(manifest.select(*keys, "month", "year", "date"), "sheet")
    vol = merged.select(
        *[F.col(c).alias(f"m_{c}") for c in keys],
        F.col("keywords").alias("m_keywords"),
        F.col("search_volume").alias("m_volume"),
    )
    cond = F.col("keywords").eqNullSafe(F.col("m_keywords"))
    for c in keys:
        cond = cond & (F.col(c) == F.col(f"m_{c}"))
    return dated.join(vol, cond, "left").select(
        *keys,
        "row_no",
        *S.KEY,
        "date",
        F.col("m_volume").alias("search_volume"),
    )


def collapse_updates(updates: DataFrame, unit=UNIT) -> DataFrame:
    """Rows equal in all output columns collapse to one (catalog case twins)."""
    return (
        updates.groupBy(*unit, "sheet", *S.KEY, "date", "search_volume")
        .agg(F.max("row_no").alias("row_no"))
    )


def enrich_catalog(catalog: DataFrame, manifest: DataFrame, merged: DataFrame, unit=UNIT) -> DataFrame:
    """Dated, described update rows: batch, sheet, the thirteen key columns, date, volume."""
    collapsed = collapse_updates(enrich_with_row_no(catalog, manifest, merged, unit), unit)
    return collapsed.select(*unit, "sheet", *S.KEY, "date", "search_volume")
