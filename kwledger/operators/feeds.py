"""Validate feed workbooks, decode their rows, and merge the two feeds.

Every step works on all batches and sheets at once: `unit` names the columns
that identify one run of the monthly process (normally just `batch`; a daily
streaming run adds the delivery day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import (
    fold_keyword,
    header_month,
    header_period_ok,
    header_year,
    month_start,
    parse_volume,
)
from kwledger.operators.catalog import catalog_sheets

UNIT = ("batch",)


def _per_feed(mapping: dict) -> F.Column:
    feed = F.col("feed")
    return F.when(feed == "primary", F.lit(mapping["primary"])).otherwise(F.lit(mapping["secondary"]))


def file_facts(feed_cells: DataFrame) -> DataFrame:
    """Per file: whether it has a 'Keywords' worksheet, and its data header row.

    The data worksheet is the first one (index 0) and its row 1 is the header.
    """
    has_keywords = (
        feed_cells.where(F.col("worksheet") == S.DATA_WORKSHEET)
        .select("file_id")
        .distinct()
        .withColumn("has_keywords_ws", F.lit(True))
    )
    headers = (
        feed_cells.where((F.col("worksheet_index") == 0) & (F.col("row_no") == 1))
        .select("file_id", F.col("cells").alias("header"))
        .distinct()
    )
    return has_keywords.join(headers, "file_id", "full")


def check_files(files: DataFrame, feed_cells: DataFrame, catalog_cells: DataFrame) -> DataFrame:
    """Counted files with their header and the list of failed checks.

    Checks: 'no_keywords_worksheet', 'too_few_columns', 'bad_period' (primary
    only) and 'sheet_not_in_catalog'. Columns: the file columns, header,
    volume_header, reasons array<string>.
    """
    in_catalog = catalog_sheets(catalog_cells).withColumn("in_catalog", F.lit(True))
    df = files.join(file_facts(feed_cells), "file_id", "left").join(in_catalog, "sheet", "left")
    header = F.col("header")
    width = F.when(header.isNull(), F.lit(0)).otherwise(F.size(header))
    primary = F.col("feed") == "primary"
    wide_enough = width >= _per_feed(S.MIN_HEADER_CELLS)
    reasons = F.array(
        F.when(~F.coalesce(F.col("has_keywords_ws"), F.lit(False)), F.lit("no_keywords_worksheet")),
        F.when(~wide_enough, F.lit("too_few_columns")),
        F.when(
            primary & (width >= S.MIN_HEADER_CELLS["primary"]) & ~header_period_ok(F.get(header, 13)),
            F.lit("bad_period"),
        ),
        F.when(F.col("in_catalog").isNull(), F.lit("sheet_not_in_catalog")),
    )
    return df.select(
        *files.columns,
        "header",
        F.get(header, _per_feed(S.VOLUME_CELL)).alias("volume_header"),
        F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"),
    )


def validate_inputs(checked: DataFrame) -> DataFrame:
    """One row per failed check per rejected file."""
    return checked.select(
        "file_id", "batch", "feed", "sheet", "path", F.explode("reasons").alias("reason")
    )


def valid_files(checked: DataFrame) -> DataFrame:
    """Counted files that passed every check."""
    return checked.where(F.size("reasons") == 0).drop("reasons")


def data_rows(feed_cells: DataFrame, valid: DataFrame, unit=UNIT) -> DataFrame:
    """Data rows (row 2 on) of the first worksheet of valid files, decoded.

    Copies of one worksheet row collapse. Columns: file_id, unit columns, feed,
    sheet, row_no, keywords (raw cell), volume_text (raw cell), volume_header,
    volume_ok, search_volume.
    """
    # A long list of files shuffles the rows, so they leave all cells behind that neither feed needs.
    needed = sorted({*S.KEYWORD_CELL.values(), *S.VOLUME_CELL.values()})
    rows = feed_cells.where((F.col("worksheet_index") == 0) & (F.col("row_no") >= 2)).select(
        "file_id", "row_no", *[F.get("cells", F.lit(i)).alias(f"cell_{i}") for i in needed]
    )
    cell = lambda of: F.when(F.col("feed") == "primary", F.col(f"cell_{of['primary']}")).otherwise(F.col(f"cell_{of['secondary']}"))
    files = valid.select("file_id", *unit, "feed", "sheet", "volume_header")
    # Only the two cells that count, of the files that count, are compared for copies.
    decoded = (
        rows.join(files, "file_id")
        .select(
            "file_id",
            *unit,
            "feed",
            "sheet",
            "row_no",
            cell(S.KEYWORD_CELL).alias("keywords"),
            cell(S.VOLUME_CELL).alias("volume_text"),
            "volume_header",
        )
        .distinct()
    )
    parsed = parse_volume(F.col("volume_text"))
    return decoded.withColumn("volume_ok", parsed["valid"]).withColumn("search_volume", parsed["value"])


def quarantine_volume_cells(rows: DataFrame, unit=UNIT) -> DataFrame:
    """Data rows whose volume cell is neither blank nor a whole number."""
    return rows.where(~F.col("volume_ok")).select(
        "file_id", *unit, "feed", "sheet", "row_no", "keywords", "volume_text"
    )


def feed_rows(rows: DataFrame, unit=UNIT) -> DataFrame:
    """Data rows that reach the merge: keyword, volume and volume header."""
    return rows.where(F.col("volume_ok")).select(
        *unit,
        F.col("feed").alias("source"),
        "sheet",
        "row_no",
        "keywords",
        "volume_header",
        "search_volume",
    )


def batch_manifest(valid: DataFrame, unit=UNIT) -> DataFrame:
    """Reporting month of each batch and sheet, from its primary file's header.

    Month keeps the header's spelling; the date reads it in any case.
    """
    h = F.col("volume_header")
    return valid.where(F.col("feed") == "primary").select(
        *unit,
        "sheet",
        "volume_header",
        header_month(h).alias("month"),
        header_year(h).alias("year"),
        month_start(header_year(h), header_month(h)).alias("date"),
    )


def merge_feeds(rows: DataFrame, manifest: DataFrame, unit=UNIT) -> DataFrame:
    """One volume per batch, sheet and lower-cased keyword; the secondary feed wins.

    The primary file's rows are stacked first and the secondary file's after,
    each in row order, and the last stacked row of a keyword is kept whole: a
    blank secondary volume still replaces a primary one. Sheets without a valid
    primary file yield nothing. The keep-last is an aggregation with map-side
    partial combine, so a keyword repeated across many rows never lands whole
    in one task.
    """
    keys = [*unit, "sheet"]
    # Every primary row has its manifest row, so one semi-join keeps all of
    # them and drops the secondary rows of sheets without a valid primary file.
    stacked = rows.join(manifest.select(*keys), keys, "left_semi").select(
        *keys,
        fold_keyword("keywords").alias("keywords"),
        F.struct(
            F.when(F.col("source") == "secondary", 1).otherwise(0).alias("priority"),
            "row_no",
            "search_volume",
            "source",
        ).alias("entry"),
    )
    return (
        stacked.groupBy(*keys, "keywords")
        .agg(F.max("entry").alias("kept"))
        .select(*keys, "keywords", "kept.search_volume", "kept.source")
    )
