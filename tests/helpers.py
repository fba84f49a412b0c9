"""Small builders for hand-made input tables."""

from __future__ import annotations

import datetime as dt

from kwledger import schema as S
from kwledger.sources.tables import Inputs

PRIMARY_HEADER = ["Keywords"] + [f"Figure {i}" for i in range(1, 13)]
SECONDARY_HEADER = ["No.", "Keyword", "Market", "Difficulty", "Volume", "CPC", "Trend"]


def primary_rows(volume_header, rows):
    """Worksheet rows of a primary export: keyword in cell 0, volume in cell 13."""
    out = [PRIMARY_HEADER + [volume_header]]
    for kw, vol in rows:
        out.append([kw] + [str(i) for i in range(12)] + [vol])
    return out


def secondary_rows(rows):
    out = [SECONDARY_HEADER]
    for n, (kw, vol) in enumerate(rows, start=1):
        out.append([str(n), kw, "mkt", "low", vol])
    return out


def build_inputs(spark, files, catalog, history, worksheet="Keywords"):
    """files: list of (file_id, batch, feed, file_name, arrived_at, rows or None)."""
    drops, cells = [], []
    for file_id, batch, feed, name, arrived, rows in files:
        path = f"/drop/{batch}/{feed}/{name}"
        drops.append((file_id, path, batch, feed, name, 100, arrived, arrived))
        for r, row in enumerate(rows or [], start=1):
            cells.append((file_id, path, worksheet, 0, r, row))
    cat = []
    for index, (sheet, header, rows) in enumerate(catalog):
        for r, row in enumerate([header] + rows, start=1):
            cat.append((sheet, index, r, row))
    hist = spark.createDataFrame(history, S.MASTER_HISTORY) if history else spark.createDataFrame([], S.MASTER_HISTORY)
    return Inputs(
        spark.createDataFrame(drops, S.DROP_FILES),
        spark.createDataFrame(cells, S.FEED_CELLS),
        spark.createDataFrame(cat, S.CATALOG_CELLS),
        hist,
    )


def history_row(row_no, country, bank, keywords, en, month, year, volume, extra=None):
    """A master_history row with the golden example's constant descriptors."""
    month_no = S.MONTHS.index(month) + 1
    return (
        row_no, bank, "-", "Affluent", "-", "-", "-", "Cards", en, keywords, country, "EN", month, year,
        dt.datetime(year, month_no, 1), volume, extra,
    )


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
