"""The whole pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, language string, n_words int, position int, row string"
ENGLISH = "the of and to in that was his with they this from have not but had which one you were her all their there would".split()
GERMAN = "der die und das nicht ist von sich auf eine dem wird auch nach wie durch wenn aber noch nur kann zwischen über".split()


def prose(words: list[str], seed: int, length: int = 150) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "s", "er", "ly", "ing", "e"]) for _ in range(length))


@pytest.fixture()
def stages(spark, monkeypatch):
    """Runs every stage and remembers the documents after each."""
    def run(rows):
        docs, kept = spark.createDataFrame(rows, SCHEMA).repartition(3), {}
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
            kept[name] = docs
        return kept
    return run


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, "web", len(text or ""), "as given", 7, 8, "kept"


def test_each_stage_takes_effect(stages):
    shared = prose(ENGLISH, 99, 60)
    rows = [document(i, prose(ENGLISH, i)) for i in range(10)] + [document(20 + i, prose(GERMAN, i), "de") for i in range(10)]
    rows += [document(40, "too short"), document(41, None), document(42, ""), document(43, "1 2 3 4 5 " * 30),
             document(44, rows[3][1]), document(45, rows[3][1].replace(" ", "\t")), rows[5],
             document(46, prose(ENGLISH, 46) + " " + shared), document(47, shared + " " + prose(ENGLISH, 47)),
             document(None, prose(ENGLISH, 48))]
    kept = stages(rows)
    ids = {name: sorted((r.doc_id for r in docs.select("doc_id").distinct().collect()), key=str) for name, docs in kept.items()}
    good = [*range(10), *range(20, 30)]
    assert ids["quality rules"] == sorted([*good, 44, 45, 46, 47, None], key=str)
    assert ids["language ID"] == ids["quality rules"]
    assert ids["SimHash near-dedup"] == sorted([*good, 46, 47, None], key=str)
    assert kept["SimHash near-dedup"].where("doc_id = 5").count() == 1
    cut = {r.doc_id: r for r in kept["suffix-array dedup"].collect()}
    assert cut[47].text.split() == prose(ENGLISH, 47).split() and cut[46].text == rows[-3][1]
    assert cut[0][4:] == (len(cut[0].text), "as given", 7, 8, "kept")
    packed = kept["packing"].collect()
    assert ids["packing"] == ids["suffix-array dedup"]
    assert all(sum(p.length for p in packed if p.doc_id == d) == next(p.doc_tokens for p in packed if p.doc_id == d) for d in good)


def test_nothing_in_nothing_out(stages):
    assert [docs.count() for docs in stages([]).values()] == [0] * 5
