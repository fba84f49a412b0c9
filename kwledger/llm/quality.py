"""Quality scores from histogram gradient-boosted trees over document statistics.

Each text becomes a short vector of counts and shares (`STATISTICS`). Boosting
works on values binned by quantile: a split is found by summing gradients for each bin. The
finished trees are complete binary trees laid out in arrays, level by level, so
a batch of documents descends all trees with array indexing alone.

The trees are fitted on at most `SAMPLE_ROWS` labelled documents, chosen by a
hash of their id; every document is scored on its whole text. A null text
is scored as an empty one.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.session import ship_package

SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.3  # documents that score lower are rejected

STATISTICS = (
    "log_bytes", "upper", "digit", "space", "line_end", "sentence_mark", "other_mark", "non_ascii",
    "log_words", "word_bytes", "long_words", "distinct_words", "top_word", "distinct_lines", "line_words",
    "upper_words", "marked_words",
)

_CLASSES = np.zeros((256, 7))
for _column, _bytes in enumerate((
    range(65, 91), range(48, 58), b" \t\r\v\f", b"\n", b".,;:?'\"-()",
    [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:?'\"-()"], range(128, 256),
)):
    _CLASSES[list(_bytes), _column] = 1


def document_statistics(text: str | None) -> np.ndarray:
    """The vector named by `STATISTICS`; shares of an empty text are 0."""
    data = (text or "").encode()
    size = len(data)
    by_class = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(size, 1)
    words = data.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return np.array([
        np.log1p(size), *by_class, np.log1p(len(words)), sum(map(len, words)) / n,
        sum(len(w) > 20 for w in words) / n, len(counts) / n, max(counts.values(), default=0) / n,
        len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / max(len(lines), 1)),
        sum(map(bytes.isupper, words)) / n, sum(w[-1:] in b"!#$%&*@^~" for w in words) / n,
    ])


@dataclass
class BoostedTrees:
    """Complete trees of one depth: node i's children are 2i+1 and 2i+2."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right if the value is above
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.value))[None, :]
        node = np.zeros((len(x), len(self.value)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.base + self.value[trees, node - (2**self.depth - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0
) -> BoostedTrees:
    """Boost on logistic loss. With one class or no rows the score is constant."""
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if n == 0 or share * (n + 1) in (0.5, n + 0.5):
        return BoostedTrees(base, depth, feature, threshold, value)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
    slot = binned + np.arange(width) * bins
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + slot).ravel()
            shape = (nodes, width, bins)
            g, h = (
                np.bincount(at, np.repeat(w, width), nodes * width * bins).reshape(shape).cumsum(2) for w in (slope, curve)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            split = gain[np.arange(nodes), best] > 1e-9
            column, cut = np.divmod(best, bins - 1)
            feature[t, first : first + nodes] = column
            threshold[t, first : first + nodes] = np.where(split, cuts[column, cut], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        value[t] = rate * g / (h + ridge)
        margin += value[t, leaf]
    return BoostedTrees(base, depth, feature, threshold, value)


def _statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(t) for t in texts], dtype=object)

    return statistics(text)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees to `labels` (doc_id, quality), on `sample_rows` documents at most.

    Labels without an id or a quality, or without a document, are not used. Of
    documents that share an id, the one with the greatest text hash is used.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.select("doc_id", F.col("quality").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    # `chosen` has at most `sample_rows` rows of two numbers, and so many rows are collected at most.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    vectors = labelled.select("doc_id", "label", F.struct(F.xxhash64("text").alias("hash"), _statistics(F.col("text")).alias("x")).alias("v"))
    rows = vectors.groupBy("doc_id", "label").agg(F.max("v").alias("v")).select("label", "v.x").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    order = np.lexsort([*x.T, rows["label"]])  # the sums don't depend on how rows arrive
    return fit_trees(x[order], rows["label"].to_numpy(float)[order])


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The model's score of each text, between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([document_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(x))

    return score.asNondeterministic()(text)  # so that Spark evaluates it once for each row
