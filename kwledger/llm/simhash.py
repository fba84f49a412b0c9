"""SimHash near-duplicate groups, with pivot distance tables as the filter.

Equal fingerprints collapse first. Two fingerprints within `max_bits` bits agree
on at least two of `max_bits + 2` bit blocks, so every link shows up among the
fingerprints that share such a pair of blocks. Within a shared key, each
fingerprint's Hamming distances to the reference fingerprints form its row in a
distance table. By the triangle inequality a pair whose rows differ by more than `max_bits` in
any column cannot be a link and is discarded; the others are verified bit by bit.

Only the links that connect a key's fingerprints leave a task, never all pairs.
Keys with many fingerprints are cut into cells that meet each other pairwise, so
no task holds more than one cell.

A null text counts as an empty one. Documents without words have fingerprint 0 and are
linked like any other. Repeated rows are documents with equal texts. Documents without an id
are linked, but cannot name a group unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.operators.graph import connected_components
from kwledger.session import ship_package, work_dir

SEED = 42
CELL = 512

# Reference fingerprints: fixed random bits, so that distances to them are nearly independent.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each weighted by its repeats."""
    # bytes.lower changes A-Z only, and bytes.split parts at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest, n = xxhash.xxh64_intdigest, len(starts)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        made = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(made.view(np.int64))

    return column(text)


def _block_keys(fp: Column, max_bits: int) -> Column:
    """One key for each pair of bit blocks: the pair's number and the bits in it."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [
        F.xxhash64(F.lit(n), fp.bitwiseAND(F.lit(signed(a | b)))) for n, (a, b) in enumerate(combinations(blocks, 2))
    ]
    return F.explode(F.array(*keys))


def _linked(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows with equal keys and fingerprints within `max_bits`; rows are sorted by key."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    left, right, step = [], [], 1
    at = np.arange(len(fps))
    while True:
        at = at[at + step < len(fps)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at
        for column in table.T:
            near = near[np.abs(column[near] - column[near + step]) <= max_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _spanning(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each row, the smallest row that it is connected to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(parts: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each key of a partition sorted by key; a key may span batches."""
    held = pd.DataFrame({"key": [], "fp": []}, dtype="int64")

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        fps = rows["fp"].to_numpy(np.int64)
        left, right = _linked(rows["key"].to_numpy(), fps.view(np.uint64), max_bits)
        label = _spanning(left, right, len(fps))
        moved = label != np.arange(len(fps))
        return pd.DataFrame({"u": fps[moved], "v": fps[label[moved]]})

    for part in parts:
        rows = pd.concat([held, part], ignore_index=True)
        if not len(rows):
            continue
        open_key = rows["key"].to_numpy() == rows["key"].iloc[-1]
        held = rows[open_key]
        yield found(rows[~open_key])
    yield found(held)


def link_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links u, v that connect all distinct fingerprints `fp` within `max_bits` bits of each other."""
    keyed = fps.select("fp", _block_keys(F.col("fp"), max_bits).alias("key"))
    crowded = (
        keyed.groupBy("key").count().where(F.col("count") > 2 * CELL).select("key", F.ceil(F.col("count") / CELL).alias("cells"))
    )
    mine = F.pmod(F.xxhash64("fp"), F.col("cells"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("cells") - 1), lambda c: F.xxhash64("key", F.least(c, mine), F.greatest(c, mine))
    )
    dealt = (
        keyed.join(crowded, "key", "left")
        .select("fp", F.explode(F.when(F.col("cells").isNull(), F.array("key")).otherwise(cells)).alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .select("key", "fp")
    )
    return dealt.mapInPandas(lambda parts: _links(parts, max_bits), "u long, v long")


def _fingerprint_groups(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Adds `cluster`, the same for all linked fingerprints, to a table with one row for each `fp`."""
    clusters = connected_components(nodes.select(F.col("fp").alias("node")), link_fingerprints(nodes.select("fp"), max_bits))
    return nodes.join(clusters.withColumnRenamed("node", "fp"), "fp")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the group's smallest doc_id."""
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    named = _fingerprint_groups(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), max_bits)
    smallest = named.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "cluster").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one left of each near-duplicate group, the one with the smallest id.

    Documents without an id come after the others. The columns stay as they are.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    # Id and text together name a row; rows equal in both are copies.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = docs.select(key.alias("row_key"), fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    groups = _fingerprint_groups(marked.groupBy("fp").agg(F.min("row_key").alias("row_key")), max_bits)
    kept = groups.groupBy("cluster").agg(F.min("row_key").alias("row_key")).select("row_key")
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "semi").dropDuplicates(["row_key"]).select("row.*")
