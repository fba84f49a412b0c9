"""Groups of similar documents against brute force, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from kwledger.llm import parity_join


def plain_groups(rows, n, percent):
    def ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return {" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} or ({" ".join(words)} if words else set())

    sets = [ngrams(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[max(root(i), root(j))] = min(root(i), root(j))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return sorted(((d, len(s), smallest.get(root(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize("n, percent, cell", [(3, 90, 1024), (5, 80, 8)])
def test_groups_match_brute_force(spark, monkeypatch, n, percent, cell):
    monkeypatch.setattr(parity_join, "CELL", cell)
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(500)}"
    texts = []
    for length in (1, 2, 4, 10, 11, 12, 21, 40, 90, 150, 400):
        base = [word() for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(40 if length == 90 else 12):
            # Edits put the copies on both sides of the threshold.
            copy = list(base)
            for _ in range(rng.randrange(1 + length // 20 + 1)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], [word()], [word(), word()]])
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    odd = [None, "", " \t ", "É", "é", "A b C", "a  B\nc", "nbsp\u00a0joined words\u2003here", "x " * 30_000]
    rows = [(i + 5, t) for i, t in enumerate(texts + odd + texts[:9])] + [(None, texts[0]), (None, "alone without an id"), (7, texts[2]), (7, texts[2])]
    docs = spark.createDataFrame([(t, i, "clash", "clash") for i, t in rows], "text string, doc_id long, node string, key string")
    found = parity_join.similar_groups(docs.repartition(5), n, percent).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_groups(rows, n, percent)


def test_no_documents(spark):
    assert parity_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_sets_share_a_part_of_their_sketches():
    rng = np.random.default_rng(2)
    for size in (10, 19, 57, 300):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        for _ in range(50):
            new = rng.integers(0, 2**64, rng.integers(0, size // 10 + 1), np.uint64)
            b = np.union1d(a[rng.permutation(len(a))[: len(a) - rng.integers(0, size // 10 + 1)]], new)
            close = 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
            shared = np.intersect1d(parity_join.sketch_parts(a, 90), parity_join.sketch_parts(b, 90))
            assert len(shared) or not close or np.array_equal(a, b)
