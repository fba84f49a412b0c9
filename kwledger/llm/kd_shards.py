"""Shards of nearly equal bytes, cut from the metadata space as a k-d tree.

A node that is to become several shards is split along the dimension in which
its documents spread widest, at the weighted median: the value that halves its bytes. For an
odd number of shards the cut is moved in proportion. Documents that share the
value at the cut are parted by a hash, so one source or language that holds
most of the bytes can still be split.

Cuts are found from histograms that Spark adds up for all nodes of a level at once and
that narrow around the cut; the driver sees a bounded number of bins for each
node, never documents. Only ids, sizes and metadata are shuffled, not texts.

A null text has no bytes; missing metadata counts as the smallest value. Rows
equal in id and text may land in one shard together.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwledger.session import work_dir

BINS = 1024
TOLERANCE = 0.0005  # of a node's bytes
SLOT_ROWS = 1024
_SPAN = 1 << 31


def _node_table(spark: SparkSession, nodes: dict[int, dict], columns: list[str]) -> DataFrame:
    """The nodes' values as a table, to be broadcast: it has a row for each shard at most."""
    table = {"node": list(nodes)} | {c: [x[c] for x in nodes.values()] for c in columns}
    return F.broadcast(spark.createDataFrame(pa.table({c: pa.array(v, pa.int64()) for c, v in table.items()})))


def with_rank(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """Replaces a text column by its value's rank among the distinct values; null stays null."""
    work_dir(rows.sparkSession)
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    # The id counts rows from 0 in its lower 33 bits and has the partition above them.
    ordered = values.repartitionByRange(column).sortWithinPartitions(column).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ranks = ordered.withColumn("part", part).join(F.broadcast(starts), "part").select(column, (F.col("start") + row).cast("double").alias(rank))
    return rows.join(ranks, column, "left").drop(column)


def _scaled(rows: DataFrame, places: list[str]) -> DataFrame:
    """Replaces the place columns by `place`, an array with each scaled to 31 bits."""
    ends = rows.agg(*(f(p).alias(f"{f.__name__}_{p}") for p in places for f in (F.min, F.max))).first()
    scaled = []
    for p in places:
        low, high = ends[f"min_{p}"] or 0.0, ends[f"max_{p}"] or 0.0
        scaled.append(F.floor((F.coalesce(p, F.lit(low)) - low) / ((high - low) or 1.0) * (_SPAN - 1)))
    return rows.withColumn("place", F.array(*scaled)).drop(*places)


def _find_cuts(rows: DataFrame, nodes: dict[int, dict]) -> None:
    """Sets `cut` of each node: keys up to it hold the bytes wanted on the left."""
    spark = rows.sparkSession
    searching = dict(nodes)
    while searching:
        ranges = _node_table(spark, searching, ["dimension", "low", "high"])
        keyed = rows.join(ranges, "node").withColumn("key", _key(F.col("dimension")))
        step = F.floor((F.col("high") - F.col("low")) / BINS) + 1
        bins = (
            keyed.where("key between low and high")
            .groupBy("node", F.floor((F.col("key") - F.col("low")) / step).alias("bin"))
            .agg(F.sum("size").alias("bytes"), F.min("key").alias("first"), F.max("key").alias("last"))
            .orderBy("node", "bin")
            .collect()
        )
        for n, x in list(searching.items()):
            for b in (b for b in bins if b["node"] == n):
                if x["left"] + b["bytes"] <= x["wanted"]:
                    x["left"] += b["bytes"]
                    x["cut"] = b["last"]
                    continue
                if b["first"] < b["last"] and b["bytes"] > TOLERANCE * x["bytes"]:
                    x["low"], x["high"] = b["first"], b["last"]
                    break
                if x["left"] + b["bytes"] / 2 <= x["wanted"]:
                    x["cut"] = b["last"]
                del searching[n]
                break
            else:
                del searching[n]


def _key(dimension: Column) -> Column:
    return F.element_at("place", (dimension + 1).cast("int")) * F.lit(_SPAN) + F.col("tie")


def kd_shards(rows: DataFrame, places: list[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Adds `shard` (from 0) and `slot` (gapless from 0 in each shard) to rows with `doc_id` and `size`.

    `places` names the numeric metadata columns, which are dropped. Give either
    the number of shards or the bytes that a shard should reach.
    """
    work_dir(rows.sparkSession)
    tie = F.pmod(F.xxhash64("doc_id", "size"), F.lit(_SPAN))
    rows = rows.checkpoint()
    rows = _scaled(rows, places).withColumn("tie", tie).withColumn("node", F.lit(0).cast("long"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    quota = {0: shards or max(1, -(-total // target_bytes))}
    while any(q > 1 for q in quota.values()):
        dims = range(len(places))
        at = lambda i: F.element_at("place", i + 1)
        spread = rows.groupBy("node").agg(
            F.sum("size").alias("bytes"), *(F.min(at(i)).alias(f"low{i}") for i in dims), *(F.max(at(i)).alias(f"high{i}") for i in dims)
        )
        nodes = {}
        for r in spread.collect():
            if quota[r["node"]] > 1:
                widest = max(dims, key=lambda i: r[f"high{i}"] - r[f"low{i}"])
                low, high = r[f"low{widest}"] * _SPAN, (r[f"high{widest}"] + 1) * _SPAN - 1
                share = quota[r["node"]] // 2 / quota[r["node"]]
                nodes[r["node"]] = {
                    "dimension": widest, "low": low, "high": high, "cut": low - 1, "left": 0, "bytes": r["bytes"], "wanted": share * r["bytes"],
                }
        _find_cuts(rows, nodes)
        if nodes:
            cuts = _node_table(rows.sparkSession, nodes, ["dimension", "cut"])
            right = F.when(_key(F.col("dimension")) > F.col("cut"), 1).otherwise(0)
            rows = (
                rows.join(cuts, "node", "left")
                .withColumn("node", F.col("node") * 2 + 1 + F.coalesce(right, F.lit(0)))
                .drop("dimension", "cut")
            )
        quota = {2 * n + 1 + side: (q // 2, q - q // 2)[side] if q > 1 else q * (1 - side) for n, q in quota.items() for side in (0, 1)}
    number = {n: i for i, n in enumerate(sorted(n for n, q in quota.items() if q))}
    names = _node_table(rows.sparkSession, {n: {"shard": i} for n, i in number.items()}, ["shard"])
    return _with_slots(rows.join(names, "node").withColumn("shard", F.col("shard").cast("int")).drop("node", "place"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Numbers each shard's rows in many small groups, which begin where the groups before them end."""
    groups = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("part", F.floor(F.col("tie") * groups / _SPAN))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("tie", "doc_id")
    numbered = rows.withColumn("row", F.row_number().over(within)).join(starts, ["shard", "part"])
    return numbered.withColumn("slot", F.col("start") + F.col("row") - 1).drop("tie", "part", "row", "start")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each document.

    The metadata dimensions are the text's length, its language and source, and the id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.log1p(F.length(text)).alias("by_length"),
        "lang",
        "source",
        F.col("doc_id").cast("double").alias("by_id"),
    )
    rows = with_rank(with_rank(rows, "lang", "by_lang"), "source", "by_source")
    return kd_shards(rows, ["by_length", "by_lang", "by_source", "by_id"], shards=shards)
