"""The document operators against plain versions of the same rules, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kwledger.llm import jobs, pieces, quality, simhash, winnowing

SCHEMA = "doc_id long, text string, found string"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain prose, near copies, and odd rows: null, empty, repeated and long texts."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 9, 40, 300, 300, 5000)]
    near = [" ".join(w if rng.random() > 0.004 else "x" for w in base[3].split()) for _ in range(60)]
    return [*base, *near, base[4], base[4], None, "", " \t\n", "A B\x0bc", "Ünï ☃ ▁ x", "a  b   c", "é" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[4], None), (3, texts[3], None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest index reachable over links of four bits or fewer."""
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    return label


def test_near_duplicate_groups(docs, texts):
    out = simhash.simhash_groups(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in out}
    assert len(out) == len(texts) + 2
    assert {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))} == {k: v for k, v in found.items() if k is not None}
    assert found[None][1] == groups[4]
    assert len(set(groups[6:66])) < 20


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = list({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for _ in range(150)})
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    groups = simhash._fingerprint_groups(frame, 4).collect()
    expected = dict(zip(prints, plain_groups(prints)))
    by_cluster = {}
    for row in groups:
        by_cluster.setdefault(row["cluster"], set()).add(expected[row["fp"] % 2**64])
    assert len(by_cluster) == len(set(expected.values())) and all(len(v) == 1 for v in by_cluster.values())


def test_one_document_of_each_group_stays(docs, texts):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids) == sorted(set(plain_groups([plain_fingerprint(t) for t in texts])))


def plain_contamination(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        item_words = split(passage)
        n = min(10, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found - {None}))


@pytest.fixture(params=["10MB", "-1"])
def broadcast_limit(spark, request):
    """Joins by broadcast, then by shuffle alone."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_benchmark_passages(spark, broadcast_limit):
    rng = random.Random(3)
    items = [(i, prose(rng, n, 6 if i % 3 else 50)) for i, n in enumerate((1, 4, 9, 10, 11, 30, 60, 12, 25))]
    items += [(10, items[5][1]), (10, items[5][1]), (11, None), (12, "..."), (None, prose(rng, 30, 50)), (None, None)]
    rows = [prose(rng, 500, 6), prose(rng, 500, 50), None, "", "w1", "- W1 -", items[6][1].upper().replace(" ", "--")]
    for _ in range(40):
        source = rng.choice([*items[3:9], items[13]])[1].split()
        at, n = rng.randrange(len(source)), rng.randrange(8, 14)
        rows.append(" ".join([prose(rng, 20), *source[at : at + n], prose(rng, 20)]))
    rows += [rows[-1]] * 30
    rows.append(" ".join([prose(rng, 300_000), items[6][1], prose(rng, 300_000)]))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = winnowing.find_passages(docs, benchmark).select("doc_id", "found.*").collect()
    assert len(out) == len(rows)
    for r in out:
        n_hit = sum(end - begin for begin, end in r["spans"])
        assert (r["n_words"], n_hit, r["items"]) == plain_contamination(rows[r["doc_id"]], items), r["doc_id"]
    report = {r["doc_id"]: r for r in winnowing.contamination_report(docs, benchmark).collect()}
    expected = plain_contamination(rows[6], items)
    assert (report[6]["n_hit"], report[6]["n_items"], report[6]["contaminated"]) == (expected[1], len(expected[2]), True)
    assert report[6]["items_sha256"] == hashlib.sha256(",".join(expected[2]).encode()).hexdigest()


def test_passages_of_items_without_id_are_dropped(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(12))
    spark.createDataFrame([(None, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "other words")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [2]


def test_pieces_match_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    for row in pieces.encoded_documents(docs, path).where("doc_id is not null").collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) + [library.eos_id()]
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(row["ids"]).encode()).hexdigest()
        spans = list(zip(row["begins"], row["ends"]))
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()
        for piece, (a, b) in zip(row["ids"], spans):
            if not library.is_byte(piece) and not library.is_control(piece):
                shown = text.encode()[a:b].decode().replace(" ", "▁")
                assert library.id_to_piece(piece) in (shown, "▁" + shown)
    digests = {r["doc_id"]: r for r in pieces.piece_digests(docs, path).collect()}
    assert all(r["aligned"] for r in digests.values())
    assert digests[2]["decoded_sha256"] == hashlib.sha256(texts[2].encode()).hexdigest()


def normalising_model(squeeze, prefix, rules):
    """The given vocabulary with a public character map and two user-defined symbols, made up for the test."""
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    spec = proto.normalizer_spec
    if rules:
        source = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(source).normalizer_spec.precompiled_charsmap
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = squeeze, prefix
    for symbol in ("<tool>", "ﬁx"):
        proto.pieces.add(piece=symbol, type=sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED)
    return proto.SerializeToString()


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", None])
@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("prefix", [True, False])
def test_spans_of_normalised_texts(rules, squeeze, prefix):
    encoder, rng = pieces.PieceEncoder(normalising_model(squeeze, prefix, rules)), random.Random(7)
    parts = [" ", "  ", "a", "The", "ﬁ", "ﬁx", "<tool>", "ＡＢ", "㍿", "é", "É", "　", "​", "\x01", "\t", "½", "☃", "한", "▁", "ß"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        ids = encoder.encode(text)
        begins, ends = encoder.spans(text, ids)
        assert begins[0] == 0 and ends[-1] == len(text.encode()), text
        assert (begins[1:] <= ends[:-1]).all() and (np.diff(begins) >= 0).all(), text
        # The library's own offsets, in characters, say where each piece's first character comes from.
        normal, offsets = encoder.processor.normalize(text, with_offsets=True)
        place = np.cumsum([0, *(encoder.lengths[i] for i in ids)])[:-1]
        at_byte = {len(normal[:i].encode()): len(text[:o].encode()) for i, o in enumerate(offsets[: len(normal)])}
        for k in range(1, len(ids) - 1):
            if place[k] in at_byte:
                assert begins[k] == at_byte[place[k]], (text, k)


def test_character_map_takes_the_longest_prefix():
    """A hand-built double array with the rules "a" -> "x" and "ab" -> "yz"."""
    import struct

    label = lambda byte, offset, leaf: byte | leaf << 8 | offset << 10
    units = [0] * 512
    units[0] = label(0, 1, 0)
    at_a = 1 ^ ord("a")
    units[at_a] = label(ord("a"), 256, 1)
    below_a = at_a ^ 256
    units[below_a] = 0x80000000
    at_b = below_a ^ ord("b")
    units[at_b] = label(ord("b"), 7, 1)
    units[at_b ^ 7] = 0x80000000 | 2
    rules = pieces.CharacterMap(struct.pack("<I", 2048) + struct.pack("<512I", *units) + b"x\0yz\0")
    assert rules.longest_prefix(b"cabc", 1) == (2, b"yz")
    assert rules.longest_prefix(b"ac", 0) == (1, b"x")
    assert rules.longest_prefix(b"ca", 0) is None


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    one_class = quality.fit_trees(x[:10], np.ones(10)).score(x[:3])
    assert (one_class > 0.9).all() and np.ptp(one_class) == 0
    assert quality.fit_trees(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_a_repeated_id_is_learnt_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "fit_trees", lambda x, y: fitted.append((x.tolist(), y.tolist())))
    rows = [(1, f"text {'x' * i}") for i in range(50)] + [(2, "other text")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    for order in (rows, rows[::-1]):
        quality.train_quality(spark.createDataFrame(order, "doc_id long, text string").repartition(3), labels)
    assert sorted(fitted[0][1]) == [0, 1] and fitted[0] == fitted[1]


def test_quality_on_held_out_documents(spark, sf_mid):
    out = jobs.quality_scores(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out")
    right = out.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark, docs, sf_small):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    assert simhash.simhash_groups(none).count() == 0
    assert simhash.keep_one(none).count() == 0
    assert winnowing.contamination_report(none, benchmark).count() == 0
    assert winnowing.contamination_report(docs, benchmark).where("contaminated").count() == 0
    assert pieces.piece_digests(none, path).count() == 0
    model = quality.train_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    scores = docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert {r["s"] for r in scores} == {0.5}
