"""Benchmark passages in documents, found by joining winnowed fingerprints.

Every run of `PASSAGE_WORDS` words that a document shares with a benchmark item
counts. Of each sliding window of k-gram hashes only the smallest is kept, on
both sides. A passage spans exactly one window, so wherever a passage is shared,
both sides keep the same fingerprint in it and no shared run is missed. The join
of the fingerprints compares the whole passages around them as well. An item
shorter than a passage is one passage of its own length, with windows of one hash.

Both sides are tables that Spark joins as their sizes suggest. A bitmap of fixed
size, set from the benchmark's fingerprints, spares the join most passages that
no item holds; it decides nothing itself. Equal texts are found once, by digest.

Null and empty texts have no words and are never contaminated; an item without
words takes no part. Repeated items count once for each id. Passages of an item
without an id are found like others, but add no id to a document's items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwledger.session import new_run_dir, ship_package

PASSAGE_WORDS = 10
GRAM_WORDS = 5
MARKS = 1 << 26  # bits of the bitmap, 8 MB
CHUNK_WORDS = 1 << 18
KNOWN_WORDS = 1 << 20  # word hashes that a task remembers

# ASCII letters (lower-cased), digits and all bytes of other characters make words; the rest parts them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


class WordHashes(dict):
    """Hashes of words, each computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of_text(self, text: str | None) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = (text or "").encode().translate(_WORD_BYTES).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k words."""
    n = max(len(words) - k + 1, 0)
    h = np.full(n, k, np.uint64)
    for j in range(k):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of `length` words: its fingerprint, the smallest k-gram hash in it, and its own hash."""
    grams = _run_hashes(words, GRAM_WORDS if length == PASSAGE_WORDS else length)
    passages = _run_hashes(words, length)
    if not len(passages):
        return passages, passages
    window = len(grams) - len(passages) + 1
    return np.lib.stride_tricks.sliding_window_view(grams, window).min(1), passages


def _item_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1)):
            words = hashes.of_text(text.as_py())
            if len(words):
                length = min(len(words), PASSAGE_WORDS)
                prints, passages = winnow(words, length)
                columns = [pa.array([x] * len(prints), t) for x, t in ((item.as_py(), pa.string()), (length, pa.int32()))]
                columns += [pa.array(x.view(np.int64)) for x in (prints, passages)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "length", "print", "passage"])


def _text_passages(batches: Iterator[pa.RecordBatch], lengths: list[int], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages whose fingerprint the bitmap holds, from many texts at a time."""
    hashes = WordHashes()

    def chunk(keys: list[bytes], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        text, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
        for length in lengths:
            prints, passages = winnow(words, length)
            bits = (prints & np.uint64(MARKS - 1)).astype(np.int64)
            at = np.flatnonzero(marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
            at = at[at + length <= ends[text[at]]]  # the others run on into the next text
            begins = at - (ends - sizes)[text[at]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.binary()).take(pa.array(text[at])),
                    pa.array(begins.astype(np.int32)),
                    pa.array((begins + length).astype(np.int32)),
                    pa.array(prints[at].view(np.int64)),
                    pa.array(passages[at].view(np.int64)),
                ],
                ["text_key", "begin", "end", "print", "passage"],
            )

    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(hashes.of_text(text.as_py()))
            size += len(texts[-1])
            if size >= CHUNK_WORDS:
                yield from chunk(keys, texts)
                keys, texts, size = [], [], 0
    if keys:
        yield from chunk(keys, texts)


def _marks(prints: DataFrame) -> np.ndarray:
    """The bitmap with a bit set for every fingerprint."""
    place = F.pmod("print", F.lit(MARKS)) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    marks = np.zeros((MARKS // 8 // 4096, 4096), np.uint8)
    for part, bits in parts.collect():
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each distinct text of the documents that shares a passage with the benchmark.

    text_key is the text's MD5 digest, `spans` has begin and end of each run of
    hit words in order, and `items` the ids of the items found, sorted as text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "passages")
    kept = lambda df, name: (df.write.parquet(f"{run}/{name}"), spark.read.parquet(f"{run}/{name}"))[1]

    passages = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        _item_passages, "item string, length int, print long, passage long"
    )
    known = kept(passages.groupBy("length", "print", "passage").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark")
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # PASSAGE_WORDS at most
    marks = spark.sparkContext.broadcast(_marks(known))

    found = (
        docs.select(_text_key(F.col("text")), "text")
        .where(F.col("text") != "")
        .mapInArrow(
            lambda batches: _text_passages(batches, lengths, marks.value),
            "text_key binary, begin int, end int, print long, passage long",
        )
        .join(known, ["print", "passage"])
        # Copies of a text meet here, before a whole text's passages do.
        .groupBy("text_key", "begin")
        .agg(F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    in_order = Window.partitionBy("text_key").orderBy("begin")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") <= reached, 0).otherwise(1)
    runs = (
        found.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy("text_key", "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items"))
    )
    texts = runs.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return kept(texts, "texts")  # with its size known, a small table is broadcast to the documents


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds a struct column `found` to the documents.

    It holds n_words and the `spans` and `items` of `contaminated_texts`, empty
    for clean documents. A column of that name is replaced.
    """
    texts = contaminated_texts(docs, benchmark)
    found = F.struct(
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).alias("n_words"),
        F.coalesce("t.spans", F.array().cast("array<struct<begin:int,end:int>>")).alias("spans"),
        F.coalesce("t.items", F.array().cast("array<string>")).alias("items"),
    )
    others = docs.drop("found").alias("d")
    return others.join(texts.alias("t"), _text_key(F.col("d.text")) == F.col("t.text_key"), "left").select("d.*", found.alias("found"))


def drop_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    texts = contaminated_texts(docs, benchmark)
    return docs.join(texts, _text_key(docs["text"]) == texts["text_key"], "left_anti")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words in benchmark passages, and the items they come from."""
    n_hit = F.aggregate("found.spans", F.lit(0), lambda total, span: total + span["end"] - span["begin"])
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
