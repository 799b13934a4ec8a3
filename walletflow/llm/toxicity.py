"""Toxicity scores of texts whose insults may be disguised.

Disguised spellings (digits and signs for letters, spaced-out letters, repeated letters) are
read as the output of a noisy channel: every character may stand for several letters or for
nothing, and the most likely reading under a letter model of the corpus is restored. A
logistic model over the words of the restored text then gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from walletflow.llm.corpus import fold, materialize, read_table
from walletflow.llm.tokens import Chunks

# Letters that a character may stand for, besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
SUBSTITUTED, DROPPED, DROPPED_REPEAT, DROPPED_LETTER = -1.5, -1.0, -0.5, -20.0
DROPPED_STAND_IN, BOUNDARY = -8.0, -1.5
_APART = re.compile(r"(?<!\w)[^\W_](?:[ .\-_*]{1,2}[^\W_]){2,}(?!\w)")
_SIGNS = re.escape("".join(STANDS_FOR))
# A letter three times in a row, only doubled letters, or a stand-in beside a letter.
_DISGUISED = re.compile(rf"([^\W\d_])\1\1|^(?:([^\W\d_])\2){{2,}}$|[{_SIGNS}][^\W\d_]|[^\W\d_][{_SIGNS}]")
_WORDS = re.compile(r"[^\W\d_]+")
_LETTERS = 28  # the 26 letters, other characters that are letters (27) and the word boundary (0)
SAMPLE_DOCUMENTS = 12_000
FEATURES = 1024
PREFIX_LETTERS = 5
RESTORED_CACHED = 200_000
THRESHOLD = 0.7


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return np.where((points >= 97) & (points < 123), points - 96, np.where(points > 127, 27, 0))


def _count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_LETTERS ** 3, dtype=np.int64)
    for batch in batches:
        for i in range(0, len(batch), 256):
            codes = _codes("  " + "  ".join(t.lower() for t in batch["text"][i:i + 256] if t) + "  ")
            total += np.bincount((codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:], minlength=len(total))
    used = np.flatnonzero(total)
    yield pd.DataFrame({"gram": used, "n": total[used]})


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, from all texts: a table of fixed size."""
    grams = docs.select("text").mapInPandas(_count_letters, "gram int, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.full(_LETTERS ** 3, 0.1)
    counts[grams["gram"]] += grams["n"]
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def decode(disguised: str, letters: np.ndarray) -> str:
    """The likeliest reading of disguised words (Viterbi over pairs of letters).

    A blank is a word boundary or nothing, whichever makes the letters around it likelier.
    """
    best: dict = {(0, 0, ""): (0.0, None)}
    for char in disguised:
        reached: dict = {}
        readings = [(c, SUBSTITUTED) for c in STANDS_FOR.get(char, "")]
        if char.isalpha() or char == " ":
            readings.append((char, BOUNDARY if char == " " else 0.0))
        for (before, last, sign), (score, text) in best.items():
            if char == " ":
                skip = 0.0
            elif char == sign:
                skip = DROPPED_REPEAT if char.isalpha() else 2 * SUBSTITUTED
            else:
                skip = DROPPED_LETTER if char.isalpha() else DROPPED_STAND_IN if char in STANDS_FOR else DROPPED
            options = [((before, last, sign), score + skip, text)]
            for letter, cost in readings:
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                if code or last:
                    options.append(((last, code, char), score + cost + letters[before, last, code], (text, letter)))
            for state, value, reading in options:
                if state not in reached or value > reached[state][0]:
                    reached[state] = (value, reading)
        best = reached
    _, text = max(((score + (letters[before, last, 0] if last else 0.0), text) for (before, last, _), (score, text)
                   in best.items()), key=lambda end: end[0])
    read = []
    while text:
        text, letter = text
        read.append(letter)
    return "".join(reversed(read)).strip()


class Restorer:
    """Restores whole texts and remembers the words it has read."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self._words = Chunks(lambda word: _WORDS.findall(self.word(word)), RESTORED_CACHED)

    def word(self, word: str) -> str:
        """One word as it is, or restored if it looks disguised. Exclamation marks after it are no letters."""
        bare = word.rstrip("!")
        return decode(bare, self.letters) if _DISGUISED.search(bare) else word

    def _split(self, text: str | None) -> list[str]:
        return _APART.sub(lambda match: decode(match.group(), self.letters), (text or "").lower()).split()

    def text(self, text: str | None) -> str:
        """The restored text in lower case, with single blanks."""
        return " ".join(map(self.word, self._split(text)))

    def words(self, text: str | None) -> list[str]:
        """The words of the restored text, without signs and digits."""
        return list(chain.from_iterable(map(self._words.__getitem__, self._split(text))))


def features(words: list[str]) -> set[str]:
    """Words of a restored text, and word beginnings with ``+`` if met at least three times."""
    starts = Counter(w[:PREFIX_LETTERS] for w in words)
    return {*words, *(s + "+" for s, n in starts.items() if n > 2)}


def restore(text: Column, letters: np.ndarray) -> Column:
    """Texts in lower case with disguised words restored; NULL gives an empty text."""
    @pandas_udf("string")
    def restored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(letters)
        for texts in batches:
            yield texts.map(restorer.text)
    return restored(text)


def _fit(samples: list[tuple[int, list[int]]], size: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge, by accelerated gradient steps."""
    present = np.zeros((len(samples), size), dtype=np.float32)
    for row, (_, used) in enumerate(samples):
        present[row, used] = 1
    toxic = np.array([label for label, _ in samples], dtype=np.float32)
    weights, bias = np.zeros(size, dtype=np.float32), float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3)))
    speed, rate = np.zeros(size + 1), 4 / (1 + np.square(present).sum(axis=1).mean())
    for _ in range(400):
        # In single precision like the matrix, which would be copied for each product otherwise.
        error = (toxic - 1 / (1 + np.exp(-(present @ weights + bias)))).astype(np.float32)
        slope = np.append(present.T @ error / len(toxic) - 1e-4 * weights, error.mean())
        speed = 0.9 * speed + slope
        weights += (rate * speed[:-1]).astype(np.float32)
        bias += rate * speed[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, letters: np.ndarray) -> tuple[dict[str, float], float]:
    """``(feature weights, bias)`` from texts ``(doc_id, text)`` and their labels ``(doc_id, toxic)``.

    At most ``SAMPLE_DOCUMENTS`` texts are used. They are drawn by a hash of the text, once per text, so
    copies do not weigh more. Only ids, hashes and labels are shuffled; the drawn texts are then
    fetched where they lie. Rows without id, text or label teach nothing.
    """
    hashed = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("row"))
    drawn = materialize(hashed.join(labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int")), "doc_id")
                        .groupBy("row").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
                        .orderBy("row").limit(SAMPLE_DOCUMENTS).select("row", "first.*"), "drawn-documents")
    # No more rows than SAMPLE_DOCUMENTS are sent to every task.
    sample = docs.select("doc_id", "text", F.xxhash64("text").alias("row")).join(
        F.broadcast(drawn), ["doc_id", "row"]).dropDuplicates(["row"])

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(letters)
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "toxic": batch["toxic"],
                                "features": [list(features(restorer.words(t))) for t in batch["text"]]})

    rows = materialize(sample.repartition(32, "row").mapInPandas(
        described, "row long, toxic int, features array<string>"), "toxicity-sample")
    total, toxic = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return {}, 4.0 if toxic else -4.0
    each = rows.select("row", "toxic", F.explode("features").alias("feature"))
    gain = F.col("t") - F.col("n") * (toxic / total)
    chosen = [r.feature for r in each.groupBy("feature").agg(F.count("toxic").alias("n"), F.sum("toxic").alias("t"))
              .where("n >= 5").orderBy(F.desc(gain * F.abs(gain) / F.col("n")), "feature").limit(FEATURES).collect()]
    place = {feature: i for i, feature in enumerate(chosen)}
    used = rows.select("toxic", F.array_intersect("features", F.array(*map(F.lit, chosen))).alias("used")).collect()
    weights, bias = _fit([(r.toxic, [place[f] for f in r.used]) for r in used], len(chosen))
    return {feature: float(weights[i]) for feature, i in place.items()}, bias


def score(docs: DataFrame, letters: np.ndarray, model: tuple[dict[str, float], float]) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1. NULL, empty and wordless texts get the model's base rate."""
    weights, bias = model
    prefixes = {f[:-1] for f in weights if f.endswith("+")}

    def evidence(words: list[str]) -> float:
        total = bias + sum(weights[w] for w in weights.keys() & set(words))
        starts = Counter(s for s in (w[:PREFIX_LETTERS] for w in words) if s in prefixes)
        return total + sum(weights[s + "+"] for s, n in starts.items() if n > 2)

    @pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(letters)
        for texts in batches:
            found = np.array([evidence(restorer.words(text)) for text in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(found, -50, 50))))

    return docs.withColumn("toxicity", toxicity(F.col("text")))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a third of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    letters = letter_model(docs)
    scored = score(docs, letters, train(docs, labels, letters))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
