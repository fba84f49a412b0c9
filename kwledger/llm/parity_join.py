"""Groups of documents with nearly the same word n-grams, by a join on parity sketches.

A document is its set of distinct n-grams. Two sets of given sizes are similar
enough if and only if their symmetric difference stays within a limit. A parity
sketch flips one bit for each n-gram, so two sketches differ in at most as many
bits as the sets differ in n-grams. Documents are dealt to bands of similar
sizes, and a band's sketches have one part more than its limit: if two sets
differ by no more than the limit, at least one part is equal. Parts that hold
almost nothing are equal by chance, so there are some spare parts, and each set
leaves out its emptiest ones. Equal parts are joined, and every candidate is
verified on the n-grams themselves.

Each part is known by a number: the combination (exclusive or) of one random
number for each of its set bits. The documents that share a part are compared
with one of them, their reference. What they differ in from the reference is
small and says exactly how they differ from each other. Those close enough to the
reference are linked to it and needn't be compared with each other; the others
meet all in the group, in cells of bounded size. Only links that connect a
group leave a task, never all its pairs.

Equal sets are one node, so copies meet nowhere. N-grams and sets are known by
64-bit hashes. Null and empty texts have no n-grams and no links.
A document without an id is linked, but can't name a group unless no member has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.operators.graph import connected_components
from kwledger.session import ship_package, work_dir

CELL = 1024
PART_BITS = 1 << 16
MARKS = 1 << 27  # 16 MB of bits
BAND_STEPS = 2  # wider bands have more parts, but fewer sets belong to two of them
COLUMNS = 4096  # n-grams compared at once


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Hashes of a text's distinct word n-grams, sorted; a shorter text is one n-gram."""
    # bytes.lower changes A-Z only, and bytes.split parts at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = min(n, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads numbers over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def limit(sizes: int, percent: int) -> int:
    """Largest symmetric difference of two sets with this sum of sizes that are similar enough."""
    return sizes * (100 - percent) // (100 + percent)


@cache
def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The band of a size with its limit, and the next band if larger similar sets can be in it."""
    number, start, found = 0, 1, []
    while not found or size * 100 // percent >= start:
        following = start
        for _ in range(BAND_STEPS):
            following = 100 * following // percent + 1
        if size < following:
            found.append((number, limit(2 * (following - 1), percent)))
        number, start = number + 1, following
    return found


def sketch_parts(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The numbers of all parts of a set's sketches. Bands where only equal sets are similar have none."""
    keys = []
    for band, apart in bands(len(hashes), percent) if len(hashes) else ():
        if apart:
            # Each of two sets can leave out `spare` parts, and one equal part still remains.
            spare = (apart + 1) // 16
            parts = apart + 1 + 2 * spare
            part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            bit = part.astype(np.uint64) * np.uint64(PART_BITS) + hashes % np.uint64(PART_BITS)
            numbers = _mixed(np.arange(parts, dtype=np.uint64) + np.uint64((band + 1) << 32))
            # A bit that is flipped twice is combined twice, which leaves nothing of it.
            np.bitwise_xor.at(numbers, part, _mixed(bit + np.uint64(1 << 62)))
            keys.append(numbers[np.argsort(np.bincount(part, minlength=parts), kind="stable")[spare:]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _node(hashes: np.ndarray) -> int | None:
    """A number for a set; equal sets have equal numbers."""
    return np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64).item() if len(hashes) else None


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


TEXTS = 256  # texts whose results leave a task at once


def _described(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """doc_id, row_key, n_ngrams, node and parts of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            piece = batch.slice(at, TEXTS)
            sets = [ngrams(t.as_py(), n) for t in piece.column(2)]
            sizes, nodes = pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(1), sizes, nodes, _longs([sketch_parts(s, percent) for s in sets])],
                ["doc_id", "row_key", "n_ngrams", "node", "parts"],
            )


def _node_sets(batches: Iterator[pa.RecordBatch], n: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """node and n-grams of the texts whose row_key is marked."""
    for batch in batches:
        if batch.num_rows:
            place = batch.column(0).to_numpy() % MARKS
            texts = batch.column(1).filter(pa.array((marks[place >> 3] >> (place & 7)) & 1 == 1))
            for at in range(0, len(texts), TEXTS):
                sets = [ngrams(t.as_py(), n) for t in texts.slice(at, TEXTS)]
                yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), _longs(sets)], ["node", "ngrams"])


def _marks(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every row_key (and so for some others)."""
    place = F.pmod("row_key", F.lit(MARKS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((MARKS // 8 // 4096, 4096), np.uint8)
    for part, bits in parts.collect():
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _connect(sizes: np.ndarray, deltas: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a group, the first one that it is connected to. `deltas` say how they differ from one set."""
    m = len(sizes)
    flat, owner = np.concatenate(deltas), np.repeat(np.arange(m), [len(d) for d in deltas])
    values, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1  # what only one set differs in is common to no two
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((m, m), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((m, COLUMNS), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    length = np.array([len(d) for d in deltas])
    apart = length[:, None] + length - 2 * common.astype(np.int64)
    linked = apart * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent)
    np.fill_diagonal(linked, True)
    label = np.arange(m)
    while True:
        # The smallest label among each set's links, and then that one's own label.
        new = np.where(linked, label, m).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of a partition sorted by key; a key may span batches."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        keys, nodes, sizes = (rows.column(i).to_numpy() for i in range(3))
        delta = rows.column(3).combine_chunks()
        flat, offsets = delta.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(delta.value_lengths().to_numpy(zero_copy_only=False)))
        edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
        u, v = [], []
        for a, b in zip(edges, edges[1:]):
            label = _connect(sizes[a:b], [flat[x:y] for x, y in zip(offsets[a:b], offsets[a + 1 : b + 1])], percent)
            moved = np.flatnonzero(label != np.arange(b - a))
            u.append(nodes[a + moved])
            v.append(nodes[a + label[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    held = None
    for batch in batches:
        if batch.num_rows:
            part = pa.Table.from_batches([batch])
            rows = part if held is None else pa.concat_tables([held, part])
            keys = rows.column(0).to_numpy()
            start = int(np.flatnonzero(keys != keys[-1]).max(initial=-1)) + 1
            held = rows.slice(start)
            if start:
                yield found(rows.slice(0, start))
    if held is not None:
        yield found(held)


def _meetings(marked: DataFrame) -> DataFrame:
    """key, node, reference and number n of nodes that share a part with others.

    Parts shared by the same nodes say the same; one of them stays.
    """
    parts = marked.where(F.size("parts") > 0).groupBy("node").agg(F.first("parts").alias("parts"))
    # Counting and joining both use this one shuffle; the join would add the filter to its side only.
    shared = parts.select("node", F.explode("parts").alias("key")).where(F.col("key").isNotNull()).repartition("key")
    groups = (
        shared.groupBy("key")
        .agg(F.min("node").alias("reference"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where(F.col("n") > 1)
        .groupBy("reference", "n", "members")
        .agg(F.min("key").alias("key"))
    )
    return shared.join(groups.select("key", "reference", "n"), "key")


def _cells(rows: DataFrame) -> DataFrame:
    """Deals each group's rows so that those not linked to the reference meet all others of the group.

    A row is copied once for each cell of the group that it has to meet.
    """
    n = (
        rows.groupBy("key")
        .agg(F.count_if(~F.col("linked")).alias("n_far"), F.count("*").alias("n"))
        .where((F.col("n_far") > 0) & (F.col("n") > 1))
        .checkpoint()
    )
    far_cells, cells = F.ceil(F.col("n_far") / CELL), F.ceil((F.col("n") - F.col("n_far")) / CELL)
    mine = lambda of: F.pmod(F.xxhash64("node"), F.greatest(of, F.lit(1)))
    none = F.array().cast("array<bigint>")
    each = lambda of, f: F.when(of > 0, F.transform(F.sequence(F.lit(1).cast("long"), of), lambda c: f(c - 1))).otherwise(none)
    near = lambda far, other: F.xxhash64("key", F.lit("near"), far, other)
    far = lambda a, b: F.xxhash64("key", F.lit("far"), F.least(a, b), F.greatest(a, b))
    dealt = (
        F.when(F.col("n") <= 2 * CELL, F.array("key"))
        .when(F.col("linked"), each(far_cells, lambda c: near(c, mine(cells))))
        .otherwise(F.concat(each(far_cells, lambda c: far(c, mine(far_cells))), each(cells, lambda c: near(mine(far_cells), c))))
    )
    return rows.join(n, "key").select(F.explode(dealt).alias("key"), "node", "reference")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_ngrams and component_id, the smallest doc_id reachable through links.

    Two documents link if they share at least `percent` % of all distinct word
    n-grams that either has.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    # The key tells copies with different ids apart, so that no text's copies gather in one task.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    marked = texts.mapInArrow(
        lambda batches: _described(batches, n, percent), "doc_id long, row_key long, n_ngrams long, node long, parts array<long>"
    ).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    nodes = (
        marked.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(first)
        .checkpoint()
    )
    met = _meetings(marked).checkpoint()

    involved = nodes.join(met.select("node").distinct(), "node", "left_semi").select("first.row_key")
    # The bitmap spares all other texts a second reading; joins leave out what it lets through in vain.
    marks = spark.sparkContext.broadcast(_marks(involved))
    sets = (
        texts.select("row_key", "text")
        .mapInArrow(lambda batches: _node_sets(batches, n, marks.value), "node long, ngrams array<long>")
        .dropDuplicates(["node"])
    )
    # The reference's n-grams join first, while the rows of a common reference are small.
    others = met.where(F.col("node") != F.col("reference"))
    pairs = others.groupBy("node", "reference").agg(F.max("n").alias("n"))
    both = pairs.join(sets.toDF("reference", "theirs"), "reference").join(sets, "node")
    delta = F.concat(F.array_except("ngrams", "theirs"), F.array_except("theirs", "ngrams"))
    compared = (
        both.select("node", "reference", "n", F.size("ngrams").alias("size"), F.size("theirs").alias("other"), delta.alias("delta"))
        .withColumn("linked", F.size("delta") * (100 + percent) <= (F.col("size") + F.col("other")) * (100 - percent))
        # In a group of two, nothing is left to compare.
        .select("node", "reference", "size", "linked", F.when(F.col("n") > 2, F.col("delta")).alias("delta"))
        .checkpoint()
    )
    pair = ["node", "reference"]
    links = (
        _cells(others.where(F.col("n") > 2).select("key", *pair).join(compared.select(*pair, "linked"), pair))
        .join(compared, pair)
        .select("key", "node", "size", "delta")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _links(batches, percent), "u long, v long")
    )
    stars = compared.where("linked").select(F.col("node").alias("u"), F.col("reference").alias("v"))
    clusters = connected_components(nodes.select("node"), stars.unionByName(links))
    named = nodes.select("node", F.col("first.doc_id").alias("first_id")).join(clusters, "node")
    # Written tables on the small side leave Spark free to split a large group in the joins.
    smallest = named.groupBy("cluster").agg(F.min("first_id").alias("component_id")).checkpoint()
    groups = named.join(smallest, "cluster").select(F.col("node").alias("set"), "component_id").checkpoint()
    # Documents without words match no set; their own key spreads them out.
    return marked.join(groups, F.coalesce("node", "row_key") == F.col("set"), "left").select(
        "doc_id", "n_ngrams", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
