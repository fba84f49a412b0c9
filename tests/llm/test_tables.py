"""The other training-data operators against brute force, on rows made up for the tests."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kwledger.llm import chat_repair, kd_shards, licenses, ngram_trie, revisits, top_products


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)) / 3)]
    rows[40:140] = [(i, rows[0][1]) for i in range(40, 140)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (None, rows[0][1]), (350, [1.0, 2.0]), (7, rows[7][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = defaultdict(list)
    for r in top_products.top_products(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    codes = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows}
    expected = {}
    for q in range(0, 300, 50):
        scores = [(-sum(a * b for a, b in zip(codes[q], codes[i])), i) for i in codes if i != q]
        expected[q] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert dict(found) == expected


def test_large_components_stay_exact():
    a, b = np.array([[2**40, 3]]), np.array([[2**20, 1], [5, 7]])
    assert top_products._product(a, b).tolist() == [[2**60 + 3, 5 * 2**40 + 21]]


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_have_equal_bytes(spark, shards):
    rng = random.Random(4)
    rows = [(i, "x" * int(rng.lognormvariate(6, 1)), rng.choice("aab"), "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    rows += [(None, None, None, None), (3000, "", "a", None), (3001, "é", "a", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    out = kd_shards.shard_documents(docs, shards).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == shards and sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    for _, group in out.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    by_id = out.set_index("doc_id")
    assert by_id.loc[3001, "size"] == 3 and by_id.loc[3001, "text_crc32"] == zlib.crc32("é".encode())


def test_sources_with_a_common_prefix_are_parted(spark):
    rows = [(i * 7919 % 4001, "same text", "en", f"https://example.org/{'abcd'[i % 4]}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = kd_shards.shard_documents(docs, 2).join(docs.select("doc_id", "source"), "doc_id")
    found = {(r["source"][-1], r["shard"]) for r in out.collect()}
    assert found == {("a", 0), ("b", 0), ("c", 1), ("d", 1)}


def test_elias_fano_round_trip():
    rng = np.random.default_rng(3)
    for values in (np.sort(rng.integers(0, 10**6, 5000)), np.zeros(70, np.int64), np.arange(3), np.array([0, 10**9])):
        assert (ngram_trie.EliasFano(**ngram_trie.EliasFano.encode(values))[np.arange(len(values))] == values).all()


def plain_scores(texts, trained, order):
    """The model's rule word by word, without quantisation; `trained` says how often each text is learnt."""
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    single, pair, after, runs = Counter(), Counter(), Counter(), Counter()
    contexts = lambda words, i: [tuple((["\n"] * order + words)[i + order - k : i + order]) for k in range(2, order)]
    for words, use in zip(tokens, trained):
        for a, b in zip(["\n", *words], words) if use else ():
            single[b] += int(use)
            pair[a, b] += int(use)
        for i, b in enumerate(words) if use else ():
            for context in contexts(words, i):
                after[context] += int(use)
                runs[context, b] += int(use)
    n, v, once = sum(single.values()), len(single), sum(c == 1 for c in single.values())
    followed = Counter(a for a, _ in pair)
    unseen = (once + 1) / (n + 2)
    for words in tokens:
        score = 0
        for i, (a, b) in enumerate(zip(["\n", *words], words)):
            left = (ngram_trie.PRIOR + ngram_trie.DISCOUNT * followed[a]) / (ngram_trie.PRIOR + single[a])
            alone = single[b] / n * (1 - unseen) if single[b] else unseen
            seen = (pair[a, b] - ngram_trie.DISCOUNT) / (single[a] + ngram_trie.PRIOR) if pair[a, b] else 0
            chance = seen + left * alone
            for context in contexts(words, i):
                if after[context]:
                    weight = ngram_trie.LONG_WEIGHT * after[context] / (after[context] + ngram_trie.PRIOR)
                    chance = weight * runs[context, b] / after[context] + (1 - weight) * chance
            score += math.log10(chance)
        yield len(words), sum(w in single for w in words), n, sum(math.log10((single[w] + 1) / (n + v + 1)) for w in words), score


@pytest.mark.parametrize(("frequent", "order"), [(0.0005, 3), (2, 3), (0.0005, 2), (0.0005, 5)])
def test_language_model_scores(spark, monkeypatch, frequent, order):
    monkeypatch.setattr(ngram_trie, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_trie, "BLOCK_TOKENS", 700)
    rng = random.Random(6)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(60))) for _ in range(200)] + [None, "", " \n", "new words only"]
    texts += texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = {r["doc_id"]: r for r in ngram_trie.score_documents(docs, F.col("doc_id") % 5 != 3, order).collect()}
    for i, expected in enumerate(plain_scores(texts, [i % 5 != 3 for i in range(len(texts))], order)):
        r = out[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == expected[:3]
        assert r["base_score"] == pytest.approx(expected[3], rel=1e-9)
        assert r["score"] == pytest.approx(expected[4], rel=0.02, abs=0.05)
    assert ngram_trie.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_word_order_beyond_pairs_counts(spark):
    """Both held-out texts have the same pairs of words; only one repeats the longer runs."""
    texts = ["x a b a c a x"] * 30 + ["x a b a c a x", "x a c a b a x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in ngram_trie.score_documents(docs, F.col("doc_id") < 30).collect()}
    assert score[30] > score[31] + 1


def test_rare_successor_of_a_very_frequent_word(monkeypatch):
    monkeypatch.setattr(ngram_trie.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts, times = ["the common", "the rare"], [20_000_000, 1]
    blocks = [next(ngram_trie._blocks(iter([pd.DataFrame({"doc_id": [i], "text": [t], "trained": [True]})]))) for i, t in enumerate(texts)]
    requests = [r for i, b in enumerate(blocks) for r in ngram_trie._ask(iter([b.assign(block=i)]), 1, {}, 3)]
    for column in ("counts", "gram_counts"):
        requests[0][column] = [(np.frombuffer(b, np.uint32) * np.uint32(times[0])).tobytes() for b in requests[0][column]]
    answers = ngram_trie._answer(pd.concat(requests, ignore_index=True))
    n_words, n_once = answers[["n_words", "n_once"]].sum()
    found = ngram_trie._score(blocks[1], answers[answers["block"] == 1], 1, {}, 3, 3 * sum(times), n_words, n_once)
    assert found["score"][0] == pytest.approx(list(plain_scores(texts, times, 3))[1][4], abs=0.02)


def plain_repair_cost(roles):
    """Cheapest repair, by trying every way to label and merge."""
    best = math.inf
    for labels in itertools.product(chat_repair.STATES[1:], repeat=len(roles)):
        for merges in itertools.product((False, True), repeat=len(roles)):
            state, cost = chat_repair.START, 0
            for given, label, merge in zip(roles, labels, merges):
                known = given in chat_repair.STATES[1:]
                cost += 0 if label == given else chat_repair.RELABEL if known else chat_repair.NAME_UNKNOWN
                if merge:
                    cost += chat_repair.MERGE if state == label else math.inf
                else:
                    cost += chat_repair.INSERT * len(chat_repair.BETWEEN[state, label]) if (state, label) in chat_repair.BETWEEN else math.inf
                state = label
            best = min(best, cost + chat_repair.INSERT * len(chat_repair.CLOSING[state]))
    return best


def test_chat_repair(spark):
    rng = random.Random(8)
    # Roles and turns are made up.
    chats = {c: [rng.choice(["user", "assistant", "system", None, "narrator"]) for _ in range(rng.randrange(1, 5))] for c in range(40)}
    chats[99] = ["user", "user", "assistant"] * 700
    rows = [(c, t, role, f"text {c}-{t}", "clash") for c, roles in chats.items() for t, role in enumerate(roles)]
    rows += [(None, None, None, None, None)]
    frame = lambda n: spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(n)
    out = chat_repair.repair_roles(frame(6)).collect()
    assert len(out) == len(rows)
    rendered, cost = defaultdict(str), Counter()
    for r in sorted((r for r in out if r["conv_id"] is not None), key=lambda r: (r["conv_id"], r["turn"])):
        rendered[r["conv_id"]] += r["rendered"]
        cost[r["conv_id"]] += r["cost"]
    for c, roles in chats.items():
        shown = [part.split("|>")[0] for part in rendered[c].split("<|") if part and not part.startswith("end|>")]
        legal = shown[1:] if shown[0] == "system" else shown
        assert legal == ["user", "assistant"] * (len(legal) // 2)
        assert rendered[c].count("<|end|>") == len(shown)
        assert all(f"text {c}-{t}" in rendered[c] for t in range(len(roles)))
        assert cost[c] == (plain_repair_cost(roles) if c != 99 else 700 * chat_repair.MERGE)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert sorted(map(str, chat_repair.repair_roles(frame(1)).collect())) == sorted(map(str, out))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert chat_repair.repair_roles(frame(1).limit(0)).count() == 0


def test_revisits(spark):
    # Captures are made up. The first URL has most of them, so it spans partitions.
    url = "HTTP://www.Site.example:80/a/?b=2&a=1#x"
    rows = [(i, url, i, 200 if i % 50 == 0 else 304, {"ETag": f'W/"{i // 100}"', "Date": str(i), "Content-Length": str(i)}) for i in range(600)]
    rows += [
        (1000, "https://site.example/a?a=1&b=2", 10_000, 304, {"etag": '"5"'}),
        (1001, "http://other.example", 5, 304, {"etag": "x"}),
        (1002, "http://dated.example/", 1, 200, {"Last-Modified": "Mon"}),
        (1003, "http://dated.example", 2, 304, {"last-modified": "Mon", "X": "1"}),
        (1004, "http://dated.example", 3, 304, None),
        (1005, None, 3, 304, {}), (1006, url, None, 304, {"etag": '"5"'}), (1007, url, 20_000, 404, {}),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at long, status int, headers map<string,string>")
    frame = frame.withColumn("captured_at", F.timestamp_seconds("captured_at"))
    out = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    assert len(out) == sum(r[3] == 304 for r in rows)
    for i in range(600):
        if i % 50:
            assert (out[i]["outcome"], out[i]["body_record"]) == ("resolved", i // 50 * 50)
            assert out[i]["headers"]["date"] == str(i) and out[i]["headers"]["content-length"] == str(i // 50 * 50)
    assert (out[1000]["outcome"], out[1000]["body_record"]) == ("resolved", 550)
    assert [out[i]["outcome"] for i in (1001, 1003, 1004, 1005, 1006)] == [
        "no earlier response", "resolved", "no validator", "no earlier response", "no earlier response"]
    assert out[1003]["headers"] == {"last-modified": "Mon", "x": "1"}
    double = frame.where("record_id in (1002, 1003)").withColumn("headers", F.create_map(*map(F.lit, ("ETag", "a", "ETAG", F.col("status").cast("string")))))
    assert revisits.resolve_revisits(double).first()["outcome"] == "resolved"


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""


def test_licenses(spark):
    texts = {
        1: ("Some words\nLicensed under the Apache License, Version 2.0.\nMore words.", ["Apache-2.0"], 0),
        2: (MIT, ["MIT"], 0),
        3: ("# " + MIT.replace("\n", "\n# "), ["MIT"], 0),
        4: ("Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"], 0),
        5: ("This work is licensed under the GNU General Public License, version 3. Then text.", ["GPL-3.0"], 0),
        6: ("You may not use this file except in compliance with the License.", [], 1),
        7: ("A driving licence is a permission to drive.", [], 0),
        8: (None, [], 0), 9: ("", [], 0), 10: ("Copyright 2020 A. All rights reserved. " * 3, ["Proprietary"], 0),
    }
    docs = spark.createDataFrame([(i, t[0], "clash") for i, t in texts.items()], "doc_id long, text string, sentences string")
    out = {r["doc_id"]: r for r in licenses.license_scan(docs).collect()}
    assert {i: (sorted(r["licenses"]), r["n_unmatched"]) for i, r in out.items()} == {i: (sorted(t[1]), t[2]) for i, t in texts.items()}


# The notices as their licences give them, with a made-up holder.
APACHE_TERMS = """you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
NOTICES = {
    "MIT": """MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "Apache-2.0": f"""Copyright 2020 Jane Doe

Licensed under the Apache License, Version 2.0 (the "License");
{APACHE_TERMS}""",
    "Apache-2.0 (ASF)": f"""Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); {APACHE_TERMS}""",
    "BSD-3-Clause": """Copyright (c) 2020, Jane Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "GPL-3.0-or-later": """Copyright (C) 2020 Jane Doe

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License version 2 as published by
the Free Software Foundation.""",
    "GPL-3.0-only": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, version 3.

This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Zlib": """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
}

DENIED = [
    "This text is not dedicated to the public domain.",
    "This library is not licensed under the MIT License.",
    "This program is not free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 2.",
    "This file was never made available under the terms of the Eclipse Public License 2.0.",
    "These files are no longer licensed under the Apache License, Version 2.0.",
]


def test_official_notices_in_all_layouts(spark):
    marked = lambda mark: lambda t: "\n".join((mark + " " + line).rstrip() for line in t.split("\n"))
    layouts = {
        "plain": str, "paragraph": lambda t: " ".join(t.split()), "hash": marked("#"), "slashes": marked("//"), "dashes": marked("--"),
        "block": lambda t: "/*\n" + marked(" *")(t) + "\n */\nint main() {}", "short block": lambda t: f"/* {t} */", "markup": lambda t: f"<!-- {t} -->",
        "windows": lambda t: marked(" *")(t).replace("\n", "\r\n"),
    }
    rows = [(f"{name}, {layout}", shape(text)) for name, text in NOTICES.items() for layout, shape in layouts.items()]
    out = licenses.license_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: (r["licenses"], r["n_unmatched"]) for r in out} == {i: ([i.split(",")[0].split(" ")[0]], 0) for i, _ in rows}


def test_denied_licenses_are_not_found(spark):
    out = licenses.license_scan(spark.createDataFrame([(t, t) for t in DENIED], "doc_id string, text string")).collect()
    assert [r["licenses"] for r in out] == [[]] * len(DENIED)


def _plain_licenses(sentences):
    """Identifiers by full match, then the rules from the first to the last, each using up what it matches."""
    found = [next((n for n, p in licenses.SENTENCES if re.fullmatch(p, s)), None) for s in sentences]
    left = [i for i, g in itertools.groupby(f for f in found if f) for i in ([i] if i == "AllRights" else g)]
    names = []
    for name, rule in licenses.RULES:
        at, matched = 0, False
        while at <= len(left) - len(rule):
            if tuple(left[at : at + len(rule)]) == rule:
                left[at : at + len(rule)] = ["|"]
                matched = True
            at += 1
        if matched and name and name not in names:
            names.append(name)
    return names, sum(i != "|" for i in left)


def test_random_mixes_of_sentences_match_a_plain_matcher(spark):
    rng = random.Random(9)
    known = [
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the software is provided as is, without warranty of any kind", "all rights reserved", "released under the mit license",
        "licensed under the gnu general public license, version 2 or later", "licensed under the gnu general public license v3 only",
        "this tool is distributed in the hope that it will be useful, but without any warranty", "licensed under cc by 4.0", "some other words with a license",
        "this tool is free software; you can redistribute it and/or modify it under the terms of the gnu lesser general public license version 2.1",
        "this is free and unencumbered software released into the public domain",
    ]
    mixes = [[rng.choice(known) for _ in range(rng.randrange(1, 9))] for _ in range(150)]
    docs = spark.createDataFrame([(i, ".\n\n".join(m) + ".") for i, m in enumerate(mixes)], "doc_id long, text string")
    out = {r["doc_id"]: (r["licenses"], r["n_unmatched"]) for r in licenses.license_scan(docs).collect()}
    assert out == {i: _plain_licenses(m) for i, m in enumerate(mixes)}


def test_repeated_turns_render_alike_with_any_partitioning(spark):
    # Made-up turns that repeat conversation, turn and role.
    turns = [(1, 0, "user", f"text {i}") for i in range(300)] + [(1, 1, "assistant", "end")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rendered = []
    for parts in (1, 8):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rendered.append(["".join(r["rendered"] for r in chat_repair.repair_roles(frame.repartition(parts + 1)).collect())])
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rendered[0] == rendered[1]
