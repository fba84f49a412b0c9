"""Conform the keyword catalog's worksheets to the master's descriptive columns.

Each worksheet has its own header row and column order; a column is found by
its exact header text. Optional columns a worksheet lacks take '-' on every
row, while blank cells stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword


def catalog_headers(catalog_cells: DataFrame) -> DataFrame:
    """One row per worksheet with its header cells (row 1)."""
    return (
        catalog_cells.where(F.col("row_no") == 1)
        .select(F.col("worksheet").alias("sheet"), F.col("cells").alias("header"))
        .distinct()
    )


def _catalog_data(catalog_cells: DataFrame) -> DataFrame:
    # Copies of a catalog row are identical: a hash distinct removes them.
    return (
        catalog_cells.where(F.col("row_no") >= 2)
        .select(F.col("worksheet").alias("sheet"), "row_no", "cells")
        .distinct()
    )


def _cell_of(header_text: str) -> F.Column:
    pos = F.array_position(F.col("header"), F.lit(header_text))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def _has(header_text: str) -> F.Column:
    return F.coalesce(F.array_contains(F.col("header"), F.lit(header_text)), F.lit(False))


def catalog_sheets(catalog_cells: DataFrame) -> DataFrame:
    """The sheets that have a catalog worksheet, with or without data rows."""
    return catalog_cells.select(F.col("worksheet").alias("sheet")).distinct()


def catalog_rows(catalog_cells: DataFrame, legacy_defaults: bool = False) -> DataFrame:
    """Every catalog row in the eleven descriptive columns, with sheet and row_no.

    With `legacy_defaults` the two segment-name columns follow the original
    tool's rule: each is '-' unless the worksheet also has the differently
    spelled header the tool tested ('Local Full Segment Name', 'English Full
    Segment Specific Name').
    """
    rows = _catalog_data(catalog_cells).join(catalog_headers(catalog_cells), "sheet", "left")
    out = {}
    for col in S.CATALOG_COLUMNS:
        if col in S.REQUIRED_HEADERS:
            out[col] = _cell_of(S.REQUIRED_HEADERS[col])
        else:
            header_text = S.OPTIONAL_HEADERS[col]
            present = _has(header_text)
            if legacy_defaults and col in S.LEGACY_TESTED_HEADERS:
                present = present & _has(S.LEGACY_TESTED_HEADERS[col])
            out[col] = F.when(present, _cell_of(header_text)).otherwise(F.lit(S.PLACEHOLDER))
    return rows.select("sheet", "row_no", *[out[c].alias(c) for c in S.CATALOG_COLUMNS])


def edition_changes(current: DataFrame, new: DataFrame) -> DataFrame:
    """Keywords that a new catalog edition adds, drops or describes differently.

    Both editions are `catalog_rows`. A sheet, bank and lower-cased keyword is
    listed if its set of descriptions (the other nine columns) differs;
    `changed_columns` names the columns whose own sets of values differ.
    """
    keys = ["sheet", "bank", "keywords"]
    described = [c for c in S.CATALOG_COLUMNS if c not in keys]

    def edition(rows, is_new):
        folded = fold_keyword("keywords").alias("keywords")
        return rows.select("sheet", "bank", folded, *described, F.lit(is_new).alias("is_new"))

    # Equal descriptions meet here, so what remains of a keyword is small.
    descriptions = (
        edition(current, False)
        .unionByName(edition(new, True))
        .groupBy(*keys, *described)
        .agg(F.bool_or(~F.col("is_new")).alias("in_current"), F.bool_or("is_new").alias("in_new"))
    )

    def values(column, where):
        # collect_set leaves out nulls, so a value is marked and null becomes an empty text.
        marked = F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
        return F.array_sort(F.collect_set(F.when(F.col(where), marked)))

    compared = descriptions.groupBy(*keys).agg(
        F.bool_or("in_current").alias("had"),
        F.bool_or("in_new").alias("has"),
        F.bool_or(F.col("in_current") != F.col("in_new")).alias("differs"),
        F.array_compact(
            F.array(*[F.when(values(c, "in_current") != values(c, "in_new"), F.lit(c)) for c in described])
        ).alias("columns"),
    )
    change = F.when(~F.col("had"), "added").when(~F.col("has"), "removed").otherwise("changed")
    return compared.where("differs").select(
        *keys,
        change.alias("change"),
        F.when(F.col("had") & F.col("has"), F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def catalog_header_report(catalog_cells: DataFrame) -> DataFrame:
    """Per worksheet: data rows, missing required headers, defaulted and ignored headers."""
    required = list(S.REQUIRED_HEADERS.values())
    optional = list(S.OPTIONAL_HEADERS.values())
    known = F.array(*[F.lit(h) for h in required + optional])
    counts = (
        catalog_cells.where(F.col("row_no") >= 2)
        .select(F.col("worksheet").alias("sheet"), "row_no")
        .distinct()
        .groupBy("sheet")
        .agg(F.count("*").alias("data_rows"))
    )
    sheets = catalog_cells.select(F.col("worksheet").alias("sheet")).distinct()
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))

    def absent(names):
        return F.array_sort(F.filter(F.array(*[F.lit(h) for h in names]), lambda h: ~F.coalesce(F.array_contains(header, h), F.lit(False))))

    ignored = F.array_sort(
        F.array_distinct(F.filter(header, lambda h: h.isNotNull() & ~F.array_contains(known, h)))
    )
    return (
        sheets.join(catalog_headers(catalog_cells), "sheet", "left")
        .join(counts, "sheet", "left")
        .select(
            "sheet",
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
            absent(required).alias("missing_required"),
            absent(optional).alias("defaulted"),
            ignored.alias("ignored"),
        )
    )
