"""Repeated passages against a search for every run of fifty words. All texts are made up."""

from __future__ import annotations

import random

import pytest

from walletflow.llm.passages import MIN_WORDS, repeated_passages

SCHEMA = "doc_id long, text string, shift string"


def repeated_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Words (document, place) inside runs of fifty that occur before."""
    seen, found = set(), set()
    for doc in sorted(texts):
        words = texts[doc].split()
        for at in range(len(words) - MIN_WORDS + 1):
            run = tuple(words[at:at + MIN_WORDS])
            if run in seen:
                found.update((doc, place) for place in range(at, at + MIN_WORDS))
            seen.add(run)
    return found


def edited_copies(seed: int, copies: int) -> dict[int, str]:
    """Copies of one text with a word changed every 30 to 90 words, and passages of 50 to 80 words set into other text."""
    draw, texts = random.Random(seed), {}
    original = [f"w{draw.randrange(5000)}" for _ in range(500)]
    for doc in range(copies):
        words, at = list(original), draw.randrange(60)
        while at < len(words):
            words[at] = f"edit{draw.randrange(10 ** 9)}"
            at += draw.randrange(30, 90)
        texts[doc] = " ".join(words)
    for doc in range(copies, 2 * copies):
        at, length = draw.randrange(400), draw.randrange(45, 80)
        filler = [f"own{draw.randrange(10 ** 9)}" for _ in range(120)]
        texts[doc] = " ".join(filler[:60] + original[at:at + length] + filler[60:])
    return texts


@pytest.mark.parametrize("partitions", [1, 40])
def test_every_repeated_word_is_found(spark, partitions):
    texts = edited_copies(partitions, 150)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeated_passages(spark.createDataFrame([(d, t, "x") for d, t in texts.items()], SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for r in found:
        own, other = texts[r.doc_id].split(), texts[r.other_doc_id].split()
        assert own[r.first_word:r.first_word + r.n_words] == other[r.other_first_word:r.other_first_word + r.n_words]
        assert (r.other_doc_id, r.other_first_word) < (r.doc_id, r.first_word) and r.n_words >= MIN_WORDS
    covered = {(r.doc_id, place) for r in found for place in range(r.first_word, r.first_word + r.n_words)}
    assert covered == repeated_words(texts)
