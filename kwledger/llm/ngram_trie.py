"""Word n-gram language model in an Elias-Fano trie, scored where its shards lie.

Documents are grouped into blocks. A block asks each shard of the model once about each
of its distinct contexts and their successors, and sends its own counts along, so one
exchange both trains the model and queries it. A shard adds up the counts and
builds its trie: a level of contexts, monotone pointers to their successors in
Elias-Fano form, and a level of successors with quantised counts, laid out in one memory-mapped buffer. A word is looked up by
successor search within its context's range. The answers return to the blocks,
which add up the documents' scores.

A successor after several words lies under the last of them, named by a hash of
the earlier words and itself. How often a longer context occurs is the count of
that same run of words one token earlier, so it needs no entry of its own.

After one word, each successor's count is discounted, and what that and a prior weight
leave goes to the single words in proportion to their counts. After more words, the
share of the successor is mixed with its probability after one word less; a
context that occurs often weighs more, and one that training never saw nothing. Words that training never saw share, as one
word, the probability that training words seen once have together. Each text
ends with an end token, which is also the context of the next text's first word.

Contexts that are frequent in the corpus are dealt over several shards by
successor. Nothing depends on how rows are dealt to blocks or shards. A null or
empty text is the end token alone. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.session import new_run_dir, ship_package

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21
FREQUENT = 0.0005  # share of all tokens from which a context may be dealt over shards
PRIOR = 5.0
DISCOUNT = 0.9
LONG_WEIGHT = 0.8  # of a frequent context of several words, against the context one word shorter
ORDER = 3  # words of the longest n-gram
COUNT_STEP = 1.01  # ratio of neighbouring quantised counts; small ones are exact
LONG = np.uint64(1 << 31)  # marks successors after more than one word
END = xxhash.xxh64_intdigest(b"\n")  # no word holds white space


def _count_levels() -> np.ndarray:
    """The counts that codes stand for, up to more than any corpus holds."""
    levels = [0]
    while levels[-1] < 1 << 48:
        levels.append(max(levels[-1] + 1, int(levels[-1] * COUNT_STEP)))
    return np.array(levels, float)


COUNTS = _count_levels()


class EliasFano:
    """A non-decreasing sequence: low bits packed, high bits in unary."""

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(-(-((top >> width) + n + 1) // 64) * 64, np.uint8)
        high[ones] = 1
        return {
            "width": np.array([width]),
            "low": np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            "high": np.packbits(high, bitorder="little").view(np.uint64),
        }

    def __init__(self, width: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.width, self.low, self.high = int(width[0]), low, high
        self.ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for i in range(0, len(at), 1 << 16):
            out[i : i + (1 << 16)] = self._take(at[i : i + (1 << 16)])
        return out

    def _take(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at, "right")
        bits = np.unpackbits(self.high[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        nth = at - self.ones[word] + np.bitwise_count(self.high[word]) + 1
        bit = (np.cumsum(bits, axis=1, dtype=np.uint8) == nth[:, None]).argmax(1)
        value = (word * 64 + bit - at) << self.width
        for b in range(self.width):
            place = at * self.width + b
            value |= (self.low[place >> 3] >> (place & 7) & 1).astype(np.int64) << b
        return value


class TrieShard:
    """Contexts, pointers, successors and codes of their counts in one mapped buffer."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        """`keys` are sorted: a context's position in the upper half, the successor's hash in the lower."""
        owner = (keys >> np.uint64(32)).astype(np.int64)
        levels = {
            "contexts": contexts,
            "totals": totals,
            "words": keys.astype(np.uint32),
            "codes": np.searchsorted((COUNTS[1:] + COUNTS[:-1]) / 2, counts).astype(np.uint16),
        }
        ends = np.searchsorted(owner, np.arange(len(contexts) + 1))
        levels |= {f"pointer_{k}": v for k, v in EliasFano.encode(ends).items()}
        buffer = mmap.mmap(-1, sum(-(-v.nbytes // 8) * 8 for v in levels.values()) + 8)
        at = 0
        for name, level in levels.items():
            levels[name] = np.frombuffer(buffer, level.dtype, len(level), at)
            levels[name][:] = level
            at += -(-level.nbytes // 8) * 8
        self.contexts, self.totals, self.words, self.codes = (levels[k] for k in ("contexts", "totals", "words", "codes"))
        self.followed = np.bincount(owner[keys & LONG == 0], minlength=len(contexts))  # distinct single successors
        self.pointers = EliasFano(*(levels[f"pointer_{k}"] for k in ("width", "low", "high")))

    def find_contexts(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of contexts, all of which the shard holds."""
        return np.searchsorted(self.contexts, hashes)

    def lookup(self, context: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Codes of successors: `sizes` of them for each context in turn; 0 if not in the trie."""
        low, end = (np.repeat(self.pointers[context + i], sizes) for i in (0, 1))
        high, active = end.copy(), np.flatnonzero(low < end)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self.words[middle] < words[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        codes = np.zeros(len(words), np.uint16)
        inside = np.flatnonzero(low < end)
        inside = inside[self.words[low[inside]] == words[inside]]
        codes[inside] = self.codes[low[inside]]
        return codes


def _blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of the block's distinct words, in blocks of about BLOCK_TOKENS tokens."""
    task, made = TaskContext.get().partitionId(), 0
    known, docs, tokens, size = {b"\n": 0}, [], [], 0

    def block() -> pd.DataFrame:
        ids = np.concatenate(tokens)
        count = np.bincount(ids, minlength=len(known))
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers, which compress well
        ids = np.argsort(order)[ids]
        hashes = np.array([END, *(xxhash.xxh64_intdigest(w) for w in list(known)[1:])], np.uint64)[order]
        often = count[order] >= FREQUENT * len(ids)
        row = {
            "block": task << 32 | made,
            "doc_ids": [d[0] for d in docs],
            "trained": [d[1] for d in docs],
            "lengths": [d[2] for d in docs],
            "words": hashes.tobytes(),
            "low": ids.astype(np.uint16).tobytes(),
            "high": (ids >> 16).astype(np.uint16).tobytes(),
            "n_trained": sum(d[2] for d in docs if d[1]),
            "often": hashes[often].view(np.int64).tolist(),
            "often_counts": count[order][often].tolist(),
        }
        return pd.DataFrame([row])

    for part in parts:
        for doc_id, text, trained in part.itertuples(index=False):
            words = (text or "").encode().lower().split()
            words.append(b"\n")
            tokens.append(np.array([known.setdefault(w, len(known)) for w in words], np.int64))
            docs.append((None if pd.isna(doc_id) else int(doc_id), bool(trained), len(words)))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield block()
                made += 1
                known, docs, tokens, size = {b"\n": 0}, [], [], 0
    if docs:
        yield block()


_BLOCK = (
    "block long, doc_ids array<long>, trained array<boolean>, lengths array<int>, words binary, low binary, high binary,"
    " n_trained long, often array<long>, often_counts array<long>"
)


def _joined_hash(name: np.ndarray, word: np.ndarray) -> np.ndarray:
    h = (name ^ (word >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


class BlockView:
    """A block's tokens, its distinct n-grams of two words and more, and the shard of each.

    `left` is an n-gram's last context word, and `grams` has each token's n-gram of every length.
    """

    def __init__(self, row, shards: int, dealt: dict[int, int], order: int):
        self.words = np.frombuffer(row.words, np.uint64)
        self.tokens = np.frombuffer(row.low, np.uint16) + (np.frombuffer(row.high, np.uint16).astype(np.int64) << 16)
        self.lengths = np.array(row.lengths, np.int64)
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.trained = np.array(row.trained, bool)[self.doc]
        self.starts = np.append(0, np.cumsum(self.lengths)[:-1])
        self.end = self.tokens[-1]
        before = self.earlier(self.tokens, self.end)
        pairs, gram = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        left, right = np.divmod(pairs, len(self.words))
        self.pair_right = right
        lefts, names, self.grams = [left], [self.words[right] & ~LONG], [gram]
        for _ in range(order - 2):
            before = self.earlier(before, self.end)
            longer, to_longer = np.unique(before * len(left) + gram, return_inverse=True)
            first, shorter = np.divmod(longer, len(left))
            left, gram = left[shorter], to_longer
            lefts.append(left)
            names.append(_joined_hash(names[-1][shorter], self.words[first]) | LONG)
            self.grams.append(gram + sum(map(len, lefts[:-1])))
        self.left, names = np.concatenate(lefts), np.concatenate(names)
        # A context has one entry for each shard that holds successors of it.
        spread = np.array([dealt.get(w, 1) for w in self.words.tolist()]) if dealt else np.ones(len(self.words), np.int64)
        first = np.cumsum(spread) - spread
        self.owner = np.repeat(np.arange(len(self.words)), spread)
        turn = np.arange(len(self.owner)) - first[self.owner]
        hashes = self.words[self.owner]
        shard = ((hashes % np.uint64(shards)).astype(np.int64) + turn) % shards  # a context meets each shard once
        order = np.lexsort((hashes, shard))
        self.owner, self.shard, self.is_first = self.owner[order], shard[order], turn[order] == 0
        place = np.argsort(order)
        entry = place[first[self.left] + ((names >> np.uint64(32)) % spread[self.left].astype(np.uint64)).astype(np.int64)]
        self.short = names.astype(np.uint32)
        self.gram_order = np.argsort(entry.astype(np.uint64) << np.uint64(32) | self.short)
        self.sizes = np.bincount(entry, minlength=len(self.owner))

    def earlier(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Each token's value of the token before it."""
        out = np.roll(values, 1)
        out[self.starts] = at_start
        return out

    def requests(self) -> Iterator[dict]:
        """One request for each shard: contexts with their counts, successors with theirs."""
        counts = np.bincount(self.tokens[self.trained], minlength=len(self.words))[self.owner]
        gram_counts = sum(np.bincount(g[self.trained], minlength=len(self.left)) for g in self.grams)[self.gram_order]
        successors = self.short[self.gram_order]
        gram_ends = np.append(0, np.cumsum(self.sizes))
        shards, starts = np.unique(self.shard, return_index=True)
        for shard, a, b in zip(shards, starts, np.append(starts[1:], len(self.shard))):
            of = slice(gram_ends[a], gram_ends[b])
            yield {
                "shard": int(shard),
                "contexts": self.words[self.owner[a:b]].tobytes(),
                "firsts": self.is_first[a:b].tobytes(),
                "counts": counts[a:b].astype(np.uint32).tobytes(),
                "sizes": self.sizes[a:b].astype(np.uint32).tobytes(),
                "successors": successors[of].tobytes(),
                "gram_counts": gram_counts[of].astype(np.uint32).tobytes(),
            }


_REQUEST = (
    "block long, shard int, contexts binary, firsts binary, counts binary, sizes binary, successors binary, gram_counts binary"
)


_ANSWER = "block long, shard int, totals binary, followed binary, codes binary, n_words long, n_once long"


def _ask(parts: Iterator[pd.DataFrame], shards: int, dealt: dict[int, int], order: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        for row in part.itertuples(index=False):
            yield pd.DataFrame([{"block": row.block} | r for r in BlockView(row, shards, dealt, order).requests()])


def _answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Build a shard from all requests' counts, then answer each request from it."""
    joined = lambda column, kind: np.concatenate([np.frombuffer(b, kind) for b in requests[column]])
    contexts, at = np.unique(joined("contexts", np.uint64), return_inverse=True)
    totals = np.bincount(at, joined("counts", np.uint32), len(contexts)).astype(np.int64)
    gram_counts = joined("gram_counts", np.uint32)
    keys = np.repeat(at.astype(np.uint64) << np.uint64(32), joined("sizes", np.uint32)) | joined("successors", np.uint32)
    seen = gram_counts > 0
    keys, gram_counts = keys[seen], gram_counts[seen]
    order = np.argsort(keys)
    keys, gram_counts = keys[order], gram_counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    summed = np.add.reduceat(gram_counts.astype(np.int64), starts) if len(keys) else gram_counts.astype(np.int64)
    trie = TrieShard(contexts, totals, keys[starts], summed)
    firsts = np.zeros(len(contexts), bool)
    firsts[at[joined("firsts", bool)]] = True
    rows = []
    for r in requests.itertuples(index=False):
        place = trie.find_contexts(np.frombuffer(r.contexts, np.uint64))
        codes = trie.lookup(place, np.frombuffer(r.sizes, np.uint32), np.frombuffer(r.successors, np.uint32))
        followed = trie.followed[place].astype(np.uint32)
        rows.append((r.block, r.shard, trie.totals[place].tobytes(), followed.tobytes(), codes.tobytes(), 0, 0))
    out = pd.DataFrame(rows, columns=["block", "shard", "totals", "followed", "codes", "n_words", "n_once"])
    out.loc[0, ["n_words", "n_once"]] = int((firsts & (totals > 0)).sum()), int((firsts & (totals == 1)).sum())
    return out


def _score(
    block: pd.DataFrame, answers: pd.DataFrame, shards: int, dealt: dict[int, int], order: int, n: int, v: int, once: int
) -> pd.DataFrame:
    row = next(block.itertuples(index=False))
    view, answers = BlockView(row, shards, dealt, order), answers.sort_values("shard")
    joined = lambda column, kind: np.frombuffer(b"".join(answers[column]), kind)
    counts = np.zeros(len(view.words), np.int64)
    counts[view.owner] = joined("totals", np.int64)
    codes = np.zeros(len(view.left), np.uint16)
    codes[view.gram_order] = joined("codes", np.uint16)
    base = np.log10((counts + 1) / (n + v + 1))
    unseen = (once + 1) / (n + 2)
    alone = np.where(counts > 0, counts / max(n, 1) * (1 - unseen), unseen)
    # A context that is dealt over shards has successors in each.
    followed = np.bincount(view.owner, joined("followed", np.uint32), len(view.words))
    left = (PRIOR + DISCOUNT * followed) / (PRIOR + counts)
    found, pairs = COUNTS[codes], slice(len(view.pair_right))
    context = view.left[pairs]
    seen = np.maximum(found[pairs] - DISCOUNT, 0) / (PRIOR + counts[context])
    chance = (seen + left[context] * alone[view.pair_right])[view.grams[0]]
    for shorter, gram in zip(view.grams, view.grams[1:]):
        times = view.earlier(found[shorter], counts[view.end])  # how often the context occurs
        weight = LONG_WEIGHT / (PRIOR + times)
        chance = weight * found[gram] + (1 - weight * times) * chance
    total = lambda x: np.bincount(view.doc, x, len(view.lengths))
    return pd.DataFrame({
        "doc_id": pd.array(row.doc_ids, "Int64"),
        "n_tokens": view.lengths,
        "n_known": total(counts[view.tokens] > 0).astype(np.int64),
        "base_score": total(base[view.tokens]),
        "score": total(np.log10(chance)),
    })


def score_documents(docs: DataFrame, is_training: Column, order: int = ORDER) -> DataFrame:
    """Train on the documents that `is_training` selects and score all of them.

    `order` is the length of the longest n-gram in words, 2 or more.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single words, add-one smoothed) and score
    (log10 probability by the n-gram model).
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "ngrams")
    kept = lambda df, name: (df.write.option("compression", "zstd").parquet(f"{run}/{name}"), spark.read.parquet(f"{run}/{name}"))[1]
    blocks = kept(docs.select("doc_id", "text", F.coalesce(is_training, F.lit(False))).mapInPandas(_blocks, _BLOCK), "blocks")
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    n_tokens, n_trained = blocks.agg(F.sum(tokens), F.sum("n_trained")).first()
    n_tokens, n_trained = n_tokens or 0, n_trained or 0
    shards = max(12, -(-n_tokens // SHARD_TOKENS))
    often = (
        blocks.select(F.inline(F.arrays_zip("often", "often_counts")))
        .groupBy("often")
        .agg(F.sum("often_counts").alias("n"))
        .where(F.col("n") >= FREQUENT * n_tokens)  # 1 / FREQUENT words at most
    )
    dealt = {r["often"] % 2**64: min(shards, -(-4 * r["n"] * shards // n_tokens)) for r in often.collect()}
    requests = blocks.mapInPandas(lambda parts: _ask(parts, shards, dealt, order), _REQUEST)
    answers = requests.groupBy("shard").applyInPandas(_answer, _ANSWER)
    answers = kept(answers, "answers")
    n_words, n_once = (x or 0 for x in answers.agg(F.sum("n_words"), F.sum("n_once")).first())
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        lambda block, found: _score(block, found, shards, dealt, order, n_trained, n_words, n_once),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(n_trained).cast("long"))
