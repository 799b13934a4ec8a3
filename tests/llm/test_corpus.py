"""The corpus operators on small, odd tables, against plain computations of the same results."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from walletflow.llm import bpe, language, licenses, likelihood, packing, passages, quality, simhash, topk, toxicity
from walletflow.llm.tokens import SPLIT_PATTERN, library_encoder, read_ranks, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, value string"
RANDOM = random.Random(3)
NAMES = ["".join(RANDOM.choice("abcdefghij") for _ in range(6)) for _ in range(4000)]


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    return " ".join(random.Random(seed).choices(NAMES, k=words))


ODD = [(1, None, None, None), (2, "", "en", "x"), (3, " \n\t ", "en", "x"), (4, "a" * 5000, None, None),
       (5, prose(1, 120), "en", "x"), (5, prose(1, 120), "en", "x"), (6, prose(1, 120), "en", "y"),
       (7, "Ünïcode 😀   text  with   blanks\n\n", "de", None), (None, prose(2, 60), "en", "x"),
       (8, prose(3, 3000), "en", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated_words(words: list[str]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_ledger(spark, empty):
    texts = ["a b c d a b c e", "x x x x x", "one\n\none\nt#o\n one", "", None, "a b c", prose(4, 80), "Ü|b c $$"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_words")
    ledger = quality.rule_ledger(docs.selectExpr("n_words AS doc_id", "n_words", "text"))
    for row in ledger.collect():
        text = texts[row.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(words)
    assert [r.doc_id for r in ledger.where(quality.passes()).collect()] == [6]
    removed = {r["rule"]: (r.failing, r.only_this) for r in quality.ablation(ledger, "base").collect()}
    assert removed == {"too_short": (7, 5), "repeated_phrases": (2, 0)}
    assert quality.rule_ledger(empty).count() == 0


def test_top_k_equals_brute_force(spark):
    values = np.random.default_rng(1).normal(size=(150, 7)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(150, values[3].tolist()), (151, None), (152, [None] * 7),
                                                              (153, [float("nan")] * 7), (154, [1.0]), (3, values[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if i < 151]
    assert set(found) == {0, 50, 100, 150}
    for query, got in found.items():
        own = next(v for i, v in usable if i == query)
        best = sorted((-int(v @ own), i) for i, v in usable if i != query)[:5]
        assert sorted(got) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert topk.top_k(vectors.where("false"), vectors).count() == 0


def test_byte_pairs_round_trip(odd, empty):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for row in bpe.tokenize(odd, path).withColumn("bytes", bpe.decode("token_ids", path)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes).decode() == (row.text or "")
    assert bpe.tokenize(empty, path).count() == 0
    pairs = bpe.BytePairs(read_ranks(path))
    for alphabet in ("ab", "a", "the in", "é日😀", "=-#", "0123456789"):
        for size in (17, 64, 301):
            text = "".join(RANDOM.choice(alphabet.replace(" ", "")) for _ in range(size))
            assert pairs.encode(text) == library.encode_ordinary(text)


def test_blanks_among_other_whitespace():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    mixed = random.Random(5)
    texts = ["a \u00a0 \u00a0 b", "a\n \nb", "a\n ", "a  b", *(
        "".join(mixed.choices("a1'.   \u00a0\n\t\x1c\x85\u2003", k=mixed.randrange(1, 12))) for _ in range(20_000))]
    for text in texts:
        assert np.frombuffer(library_encoder(path)(text), "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_packing_is_gapless_and_complete(odd, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(odd, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in ODD}
    assert sum(p.length for p in pieces) == sum(len(ids[i]) for i, *_ in ODD)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[p.doc_id]))
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_patterns_use_up_the_demand():
    demand = np.random.default_rng(2).integers(0, 60, size=64)
    chosen = packing.whole_patterns(demand)
    assert (sum(times * pattern for times, pattern in chosen) == demand).all()
    assert all(pattern @ np.arange(1, 65) <= 64 for _, pattern in chosen)
    # Rounding may add a little to the optimum of the linear program.
    assert sum(times for times, _ in chosen) <= 1.05 * packing.fractional_patterns(demand)[1].sum()


def test_language_id(spark, odd, empty):
    english, german = "the house is near the water and the trees", "das Haus ist nah am Wasser und bei den Bäumen"
    model = language.train(spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)],
                                                 "text string, lang string"))
    docs = spark.createDataFrame([(1, "the trees and the house"), (2, "und das Wasser"), (3, "12 !?"), (4, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.language.lang_pred for r in language.predict(docs, model).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.predict(odd, model).count() == len(ODD)
    assert {r.language.lang_pred for r in language.predict(odd, language.train(empty)).collect()} == {"und"}


def test_fingerprints_and_groups(spark, odd, empty):
    words = prose(1, 120).split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(118)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 118)
    assert simhash.text_fingerprint(prose(1, 120), 3) & (2 ** 64 - 1) == expected
    groups = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).where("doc_id IS NOT NULL").collect())
    assert groups == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7), (8, 8)]
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8]
    assert simhash.near_duplicates(empty).count() == 0


def test_similar_fingerprints_equal_brute_force(spark):
    base = [RANDOM.getrandbits(64) - 2 ** 63 for _ in range(30)]
    near = [b ^ (1 << RANDOM.randrange(63)) ^ (1 << RANDOM.randrange(63)) for b in base for _ in range(4)]
    values = sorted({*base, *near, 0, 1, -1})
    for bits in (0, 3, 4):
        found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), bits).collect()
        brute = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2 ** 64 - 1)).count("1") <= bits}
        assert {tuple(sorted(r)) for r in found} == brute


def test_repeated_passages(spark, odd, empty):
    shared = prose(9, 60)
    docs = spark.createDataFrame([(1, prose(10, 90) + " " + shared, 1), (2, shared + "\n" + prose(11, 70), 1),
                                  (3, prose(12, 200), 1), (4, prose(10, 40), 1)], "doc_id long, text string, n_chars long")
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.other_doc_id, r.other_first_word) for r in found} == {(2, 0, 60, 1, 90)}
    kept = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert kept[2].text == prose(11, 70) and kept[2].n_chars == len(kept[2].text) and len(kept) == 4
    assert passages.remove_repeated_passages(odd).where("doc_id = 6").count() == 0
    assert passages.repeated_passages(empty).count() == 0


def test_toxicity_restores_disguised_words(spark, odd, empty):
    # Made-up labelled texts.
    rows = [(prose(i, 30) + (" idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    letters = toxicity.letter_model(labelled)
    rows = labelled.withColumn("doc_id", F.monotonically_increasing_id())
    model = toxicity.train(rows, rows.select("doc_id", "toxic"), letters)
    docs = spark.createDataFrame([(1, prose(900, 30) + " 1d10t"), (2, prose(901, 30)), (3, "you idiooot"), (4, None)],
                                 "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.score(docs, letters, model).collect()}
    assert score[1] > 0.7 and score[3] > 0.7 and score[2] < 0.3 and 0 <= score[4] < 0.7
    assert toxicity.score(odd, letters, toxicity.train(empty, empty.selectExpr("doc_id", "1 AS toxic"), letters)).count() == len(ODD)


def test_spellings_are_restored(spark):
    # Made-up sentences that teach the letter model; insults serve as test words only.
    plain = "you are an idiot . you are a moron . what a whore . kiss my ass . a mean idiot said so to an ass".split(" . ")
    restorer = toxicity.Restorer(toxicity.letter_model(spark.createDataFrame([(t,) for t in plain * 50], "text string")))
    for disguised, restored in {
            "you are a m o r o n": "you are a moron", "y o u a r e a n i d i o t": "you are an idiot", "idi0t!": "idiot",
            "1d10t": "idiot", "whor3": "whore", "a$$": "ass", "iiddiioott": "idiot", "m.o.r.o.n": "moron",
            "Moooron said 100%": "moron said 100%"}.items():
        assert restorer.text(disguised) == restored


def test_likelihood(spark, odd, empty):
    scored = likelihood.score_documents(odd, odd).collect()
    counts: dict = {}
    for _, text, *_ in ODD:
        for token in [*(text or "").encode().lower().split(), b"\n"]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    assert len(scored) == len(ODD)
    text_of = dict((i, t) for i, t, *_ in ODD)
    for row in scored:
        tokens = [*(text_of[row.doc_id] or "").encode().lower().split(), b"\n"]
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), len(tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert likelihood.score_documents(odd, empty).count() == len(ODD)
    # One part, so all codes can be asked for at once.
    grams = likelihood.count_corpus(odd).where(f"kind = {likelihood.GRAM}").selectExpr("0 AS part", "key", "n")
    shared, counted = likelihood.shared_contexts(grams), grams.toPandas()
    contexts = np.append(np.unique(counted["key"].to_numpy() >> 8)[::7], [0, 1 << 39])
    codes = np.sort((contexts[:, None] << 8 | np.arange(256)).ravel())
    chance = 10.0 ** likelihood.byte_chances(counted, codes, shared)
    assert np.allclose(chance.reshape(-1, 256).sum(axis=1), 1)


def test_pieces_are_handed_on_before_a_whole_batch_is_cut(spark, odd, monkeypatch):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = sorted(map(tuple, packing.cut_documents(odd, ranks, 16).collect()), key=repr)
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 3)
    assert sorted(map(tuple, packing.cut_documents(odd, ranks, 16).collect()), key=repr) == whole


def test_counting_splits_a_batch_of_texts_bit_by_bit(monkeypatch):
    monkeypatch.setattr(likelihood, "BYTES_AT_ONCE", 1 << 16)
    batch = pd.DataFrame({"text": ["so it goes " * 400] * 1000})
    tracemalloc.start()
    counted = pd.concat(likelihood._count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words = dict(zip(counted["key"], counted["n"]))
    assert [words[likelihood.word_key(w)] for w in (b"so", b"goes", b"\n")] == [400_000, 400_000, 1000]
    assert peak < 4 * 4_400_000


def test_likelihood_of_many_blocks(spark, odd, monkeypatch):
    """Blocks that take turns with copies of the trees are scored like a single one."""
    def scores():
        rows = likelihood.score_documents(odd, odd).collect()
        return sorted((r.doc_id or 0, r.n_tokens, r.score, r.bits_per_byte) for r in rows)

    together = scores()
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", 20)
    monkeypatch.setattr(likelihood, "LEAST_PARTS", 2)
    monkeypatch.setattr(likelihood, "BYTES_PER_PART", 5000)
    assert scores() == [pytest.approx(row) for row in together]
    text_of = dict((i or 0, t) for i, t, *_ in ODD)
    for doc_id, n_tokens, score, bits in together:
        scored = sum(len(w) + 1 for w in (text_of[doc_id] or "").encode().split()) + 1
        assert bits == pytest.approx(-score * np.log2(10) / scored)


def weighted_chance(text: bytes, context: bytes, byte: int) -> float:
    """Context-tree weighting by its definition, for one byte after ``context``."""
    depth = likelihood.DEPTH
    padded = b"\n" * depth + text
    met = [(padded[i - depth:i], padded[i]) for i in range(depth, len(padded))]

    def block(bits):
        ones = sum(bits)
        return (math.gamma(len(bits) - ones + 0.5) * math.gamma(ones + 0.5) / math.gamma(len(bits) + 1) / math.pi)

    chance = 1.0
    for bit in range(8):
        alike = [(c, b >> (7 - bit) & 1) for c, b in met if b >> (8 - bit) == byte >> (8 - bit)]

        def estimate(bits):
            return (sum(bits) + 0.5) / (len(bits) + 1)

        def node(length, ending):
            """Evidence below the node, and its chance of a one if it lies on the way of ``context``."""
            bits = [b for c, b in alike if c.endswith(ending)]
            longer = {c[-length - 1:] for c, _ in met if c.endswith(ending)} if length < depth else set()
            nodes = {e for e in longer if sum(c.endswith(e) for c, _ in met) >= likelihood.LEAST_SEEN}
            rest = [b for c, b in alike if c.endswith(ending) and not any(c.endswith(e) for e in nodes)]
            evidence, one = block(rest), estimate(rest)
            for e in nodes:
                below, deeper = node(length + 1, e)
                evidence *= below
                if context.endswith(e):
                    one = deeper
            both = (block(bits) + evidence) / 2
            stop = block(bits) / 2 / both
            return both, stop * estimate(bits) + (1 - stop) * one

        one = node(0, b"")[1]
        chance *= one if byte >> (7 - bit) & 1 else 1 - one
    return chance


def test_context_trees_follow_their_definition(spark):
    text = b"abracadabra abracadabra cadabra "
    grams = likelihood.count_corpus(spark.createDataFrame([(text.decode(),)], "text string")).where(
        f"kind = {likelihood.GRAM}").selectExpr("pmod(key div (1L << 24), 3) AS part", "key", "n")
    shared, counted = likelihood.shared_contexts(grams), grams.toPandas()
    for context, byte in ((b"dabra", b" "), (b"abrac", b"a"), (b"zzzra", b"c"), (b"zzzzz", b"z"), (b"racad", b"x")):
        code = int.from_bytes(context[::-1] + byte, "big")
        part = counted[counted["part"] == (code >> 24) % 3]
        found = likelihood.byte_chances(part, np.array([code]), shared)
        assert 10 ** found[0] == pytest.approx(weighted_chance(text + b"\n", context, byte[0]))


def test_rare_contexts_count_in_large_corpora(spark):
    rare = "qxjzkvwq"
    rows = [(i, prose(i, 1000)) for i in range(200)] + [(1000 + i, f"{rare} {prose(i, 5)}") for i in range(8)]
    learned = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, rare), (2, rare[::-1])], "doc_id long, text string")
    score = {r.doc_id: r.score for r in likelihood.score_documents(asked, learned).collect()}
    assert score[1] > score[2] + 8


def test_licenses_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("p/LICENSE", "Licensed under the Apache License, Version 2.0."), ("p/a/x.py", "import os"),
        ("p/a/y.py", "print(1)\n# Released under the MIT License."), ("q/z.py", None), (None, "text"),
        ("p/a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("p/a/b/c/d.py", "")],
        "path string, text string")
    found = {r.path: (r.license, r.origin) for r in licenses.file_licenses(files).collect()}
    assert found == {"p/LICENSE": ("Apache-2.0", "own"), "p/a/x.py": ("Apache-2.0", "inherited"),
                     "p/a/y.py": ("MIT", "own"), "q/z.py": (None, None), None: (None, None),
                     "p/a/b/COPYING": ("GPL-3.0", "own"), "p/a/b/c/d.py": ("GPL-3.0", "inherited")}
    assert licenses.file_licenses(files.where("false")).count() == 0


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY."""
APACHE_HEADER = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""
MIT_FILE = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_FILE = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
GPL_FILE = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.

  The GNU General Public License is a free, copyleft license for
software and other kinds of works."""


def test_top_k_ranks_very_large_components(spark):
    rows = [(0, [1e6, 1.0]), (1, [1e6, -3.0]), (2, [-2e6, 5.0]), (3, [0.5, 2.0]), (50, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=4).collect()}
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    for query in (0, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert [found[query, place + 1] for place in range(4)] == [(i, -score) for score, i in best]


def test_standard_headers_and_licence_files(spark):
    code = "\n\nimport os\nprint(os.name)"
    rows = [("g/LICENSE", GPL_FILE), ("m/LICENSE", MIT_FILE), ("b/COPYING.txt", BSD_FILE), ("m/gpl.py", GPL_HEADER + code),
            ("m/deep/er/apache.c", APACHE_HEADER + code), ("none/x.py", code)]
    rows += [(f"{folder}/src/{i}.py", f"{prose(i, 40)} license software copy") for folder in "gmb" for i in range(20)]
    found = {r.path: (r.license, r.origin) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[path] for path, _ in rows[:6]] == [("GPL-3.0", "own"), ("MIT", "own"), ("BSD-3-Clause", "own"), ("GPL-3.0", "own"),
                                                     ("Apache-2.0", "own"), (None, None)]
    inherited = {"g": "GPL-3.0", "m": "MIT", "b": "BSD-3-Clause"}
    assert all(found[path] == (inherited[path[0]], "inherited") for path, _ in rows[6:])
