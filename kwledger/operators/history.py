"""The master: import once, then insert-if-absent.

A master key is the thirteen columns bank ... year, compared exactly with null
equal to null. Recorded rows always win over updates, so a refresh only ever
appends rows whose key is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import pack, unpack
from kwledger.operators.feeds import UNIT


PAYLOAD = ("date", "search_volume", "remarks")


def import_master(history: DataFrame, payload: tuple = PAYLOAD) -> DataFrame:
    """One row per key: the row with the highest row_no, whole; date loses its time.

    `payload` names the non-key columns to carry. Reports that need only the
    volume pass ("search_volume",), so the scan skips dates and long remarks.
    """
    single, repeated = split_history(history, payload)
    return single.unionByName(repeated)


def split_history(history: DataFrame, payload: tuple = PAYLOAD) -> tuple[DataFrame, DataFrame]:
    """The imported rows in two parts: those whose key surely occurs once, as they are read, and all others.

    Only hashes of the keys are shuffled to find which occur again. They mark
    bits in a bitmap of fixed size, and just the rows that fall on a marked bit
    are grouped by their key. So a row without a marked bit never leaves its task, and one that shares a
    bit by chance is only grouped in vain: the thirteen columns decide what is equal.
    """
    slot = F.pmod(key_hash(), F.lit(BITMAP_BITS))
    again = history.groupBy(key_hash()).agg(F.count("*").alias("n")).where("n > 1").select(F.pmod("_key_hash", F.lit(BITMAP_BITS)).alias("slot"))
    bitmap = again.groupBy(F.floor(F.col("slot") / BITS_PER_ROW).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITS_PER_ROW).alias("_bits")
    )
    rows = history.select("row_no", *S.KEY, *payload, slot.alias("_slot")).withColumn("_part_no", F.floor(F.col("_slot") / BITS_PER_ROW))
    place = (F.col("_slot") % BITS_PER_ROW).cast("int")
    byte = F.ascii(F.decode(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    marked = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(bitmap), F.col("_part_no") == F.col("_part"), "left")
    out = lambda kept: [F.to_date(f"{kept}date").alias("date") if c == "date" else F.col(f"{kept}{c}").alias(c) for c in payload]
    repeated = (
        looked_up.where(marked)
        .groupBy(key_hash(), *S.KEY)
        .agg(F.max(F.struct("row_no", *payload)).alias("kept"))
        .select("kept.row_no", *S.KEY, *out("kept."))
    )
    return looked_up.where(~marked).select("row_no", *S.KEY, *out("")), repeated


# 32 MB in all, however long the history is; one row of the bitmap holds what bitmap_construct_agg can.
BITMAP_BITS = 2**28
BITS_PER_ROW = 2**15


def key_hash() -> F.Column:
    """A 64-bit hash of the thirteen key columns that tells null from any text."""
    parts = []
    for c in S.KEY:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.xxhash64(*parts).alias("_key_hash")


def pick_updates(updates: DataFrame, unit=UNIT) -> DataFrame:
    """One update per key: the earliest unit, then greatest sheet, then highest row_no."""
    order = [F.col(c).asc() for c in unit] + [F.col("sheet").desc(), F.col("row_no").desc()]
    w = Window.partitionBy("_key").orderBy(*order)
    ranked = packed_keys(updates).withColumn("_rank", F.row_number().over(w))
    return whole_keys(ranked.where(F.col("_rank") == 1), updates.columns)


def packed_keys(rows: DataFrame, *others: str) -> DataFrame:
    """Rows with their thirteen key columns as one text `_key`, which is shorter to shuffle and equal null for null.

    `others` names the further columns to keep, all by default.
    """
    return rows.select(pack(S.KEY).alias("_key"), *(others or [c for c in rows.columns if c not in S.KEY]))


def whole_keys(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of rows from `packed_keys`, key columns among them."""
    keys = dict(zip(S.KEY, unpack("_key", S.KEY), strict=True))
    keys["year"] = keys["year"].cast("long").alias("year")
    return rows.select(*[keys.get(c, F.col(c)) for c in columns])


def key_of(rows: DataFrame) -> DataFrame:
    """Only the packed keys of rows."""
    return rows.select(pack(S.KEY).alias("_key"))


def recorded_keys(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Packed master keys that some update also carries, and perhaps a few others whose hash is equal.

    A semi-join streamed over the master against the hashes of the (much smaller)
    update keys: the master is scanned, not shuffled, when Spark finds the
    update side small enough to broadcast, and it keeps a sort-merge join
    otherwise. Millions of whole keys would weigh far more than Spark expects of one column.
    """
    hashed = master.select(pack(S.KEY).alias("_key"), key_hash())
    return hashed.join(updates.select(key_hash()), "_key_hash", "left_semi").select("_key")


def recorded_rows(updates: DataFrame, master: DataFrame) -> DataFrame:
    """Updates whose key is in the master (null-safe semi-join)."""
    return whole_keys(packed_keys(updates).join(key_of(master), "_key", "left_semi"), updates.columns)


def absent_from(updates: DataFrame, master: DataFrame) -> DataFrame:
    """Updates whose key is absent from the master (null-safe anti-join)."""
    return whole_keys(packed_keys(updates).join(key_of(master), "_key", "left_anti"), updates.columns)


def absent_from_table(staged_updates: DataFrame, master_table: DataFrame) -> DataFrame:
    """Staged updates whose key is absent from a master table.

    The master table is only semi-joined against the update keys (see
    `recorded_keys`), and the anti-join then runs between two small sides.
    `staged_updates` should be materialised, as it is read twice.
    """
    present = recorded_keys(master_table, staged_updates)
    return whole_keys(packed_keys(staged_updates).join(present, "_key", "left_anti"), staged_updates.columns)


def new_rows(updates: DataFrame, master: DataFrame, unit=UNIT) -> DataFrame:
    """Rows a refresh inserts: winning updates whose key the master lacks."""
    return absent_from(pick_updates(updates, unit), master)


def periods_filter(periods: list[tuple]) -> F.Column:
    """Predicate on the master's year/month partitions for the given periods."""
    cond = F.lit(False)
    for year, month in periods:
        y = F.col("year").isNull() if year is None else F.col("year") == F.lit(year)
        m = F.col("month").isNull() if month is None else F.col("month") == F.lit(month)
        cond = cond | (y & m)
    return cond


def as_master_rows(rows: DataFrame) -> DataFrame:
    """Inserted rows in the master table's layout: no row_no, no remarks,
    and the batch, sheet and (in daily runs) delivery day that supplied them."""
    day = [F.col("delivery").alias("source_delivery")] if "delivery" in rows.columns else []
    return rows.select(
        *day,
        F.lit(None).cast("long").alias("row_no"),
        *S.KEY,
        "date",
        "search_volume",
        F.lit(None).cast("string").alias("remarks"),
        F.col("batch").alias("source_batch"),
        F.col("sheet").alias("source_sheet"),
    )


def blocked_corrections(updates: DataFrame, master: DataFrame, unit=UNIT) -> DataFrame:
    """Updates for recorded keys whose volume differs from the recorded one."""
    recorded = packed_keys(master, "search_volume").withColumnRenamed("search_volume", "recorded_volume")
    offered = packed_keys(updates, *unit, "sheet", "search_volume").withColumnRenamed("search_volume", "offered_volume")
    changed = offered.join(recorded, "_key").where(~F.col("offered_volume").eqNullSafe(F.col("recorded_volume")))
    return whole_keys(changed, [*S.KEY, *unit, "sheet", "recorded_volume", "offered_volume"])
