"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from walletflow.llm.corpus import fold, read_table

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For each code point whether it is a letter; built once per process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHARS_AT_ONCE`` characters, with the index of their first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Start of each text, per order the bucket of the n-gram at each character, and which texts have letters.

    Characters that are no letters count as blanks. Two blanks end each text, so no n-gram
    reaches into the next one's letters.
    """
    padded = [t.lower() + "  " for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])[:-1]]).astype(np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letter_table()[codes]
    codes = np.where(letter, codes, np.uint32(32)).astype(np.uint32)
    grams, mixed = [], np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        ahead = np.full(len(codes), 32, dtype=np.uint32)
        ahead[:len(codes) - order + 1] = codes[order - 1:]
        mixed = (mixed + ahead + np.uint32(order)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if order in ORDERS:
            grams.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(16))
    return starts, grams, np.add.reduceat(letter, starts, dtype=np.int64) > 0


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    texts_of: dict[str, int] = {}
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            texts_of[lang] = texts_of.get(lang, 0) + len(group)
            for _, texts in _chunks(group["text"].tolist()):
                for gram in _hashed_ngrams(texts)[1]:
                    total += np.bincount(gram, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], texts_of[lang])})


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(languages, log probabilities [bucket, language], log priors)`` from rows ``(text, lang)``.

    Counts run over all given rows, one partial table per task. The model holds ``BUCKETS``
    numbers per language, whatever the size of the corpus. Rows with a NULL text or language
    teach nothing.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.mapInPandas(_count_ngrams, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    seen = np.zeros((BUCKETS + 1, len(languages)))
    seen[table["bucket"].to_numpy(), table["lang"].map(column).to_numpy(dtype=int)] = table["n"]
    texts, grams = seen[-1], seen[:-1] + SMOOTHING
    with np.errstate(divide="ignore"):
        return languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(texts / max(1, texts.sum()))


def identify(texts: list[str], languages: list[str], weights: np.ndarray, priors: np.ndarray):
    """Language and posterior probability of each text."""
    found, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if not languages:
        return found, score
    for first, chunk in _chunks(texts):
        starts, grams, lettered = _hashed_ngrams(chunk)
        total = np.tile(priors, (len(chunk), 1))
        for column in range(len(languages)):
            weight = np.ascontiguousarray(weights[:, column])
            for gram in grams:
                total[:, column] += np.add.reduceat(weight[gram], starts, dtype=np.float64)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        part = slice(first, first + len(chunk))
        found[part] = np.where(lettered, np.array(languages, dtype=object)[best], UNKNOWN)
        score[part] = np.where(lettered, share, 0.0)
    return found, score


def predict(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang_pred`` and ``score`` (the posterior probability).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text under a
    model that saw no labelled row. Equal scores go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        found, score = identify([t or "" for t in texts], *shared.value)
        return pd.DataFrame({"lang_pred": found, "score": score})

    return docs.withColumn("language", language_of(F.col(text)))


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(fold("doc_id", 4) != 2))
    predicted = predict(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.lang_pred", "language.score")
