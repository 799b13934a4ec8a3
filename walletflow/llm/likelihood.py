"""Text likelihood by context-tree weighting over bytes.

Each byte is eight binary decisions, and each decision has a context tree over the bytes
before it. A node estimates its decision with the Krichevsky-Trofimov rule; the trees of
all depths are mixed with the weights that the training texts give them, so frequent
contexts speak for themselves and rare ones through shorter ones.

Every context that was met at least ``LEAST_SEEN`` times has a node of its own, so the trees grow
with the corpus; all rarer contexts below a node share one leaf. Only the contexts of up to
``SHARED_DEPTH`` bytes, of which there are few, are known to every task. The deeper trees are dealt
into parts by the bytes nearest to the decision, and stay distributed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from walletflow.llm.corpus import block_count, fold, materialize, read_table

DEPTH = 5
SHARED_DEPTH = 2
LEAST_SEEN = 2
LEAST_PARTS, CODES_PER_PART = 64, 1 << 19
BYTES_AT_ONCE = 1 << 21
COUNTED_AT_ONCE = 1 << 18
BLOCK_BYTES = 4 << 20
BYTES_PER_PART = 16 << 20
SMOOTHING = 0.1
END = b"\n"
WORD, GRAM = 0, 1


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, ASCII letters in lower case."""
    return (text or "").encode().lower().split()


def word_key(word: bytes) -> int:
    """A word as a signed 64-bit hash."""
    return xxh64_intdigest(word) - (1 << 63)


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, starts)`` of runs of texts; each text follows ``DEPTH`` end marks, its context at the start."""
    pad, run, size = END * DEPTH, [], 0
    for i, text in enumerate(texts):
        run.append(pad + text)
        size += len(run[-1])
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            lengths = np.fromiter(map(len, run), dtype=np.int64)
            yield np.frombuffer(b"".join(run), dtype=np.uint8), np.cumsum(lengths) - lengths
            run, size = [], 0


def _as_bytes(words: list[bytes]) -> bytes:
    """What is scored: each word and a blank, then the end mark."""
    return b" ".join(words) + b" " + END if words else END


def _gram_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each scored byte in the lowest digits, above it the ``DEPTH`` bytes before it, the nearest highest."""
    scored = np.ones(len(data), dtype=bool)
    for i in range(DEPTH):
        scored[starts + i] = False
    codes = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        codes[back:] |= data[:-back].astype(np.int64) << (8 * (DEPTH + 1 - back))
    return codes[scored]


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def _split_texts(batches: Iterator[pd.DataFrame]) -> Iterator[list[list[bytes]]]:
    """The words of each text, for about ``BYTES_AT_ONCE`` of text at a time: split, a text takes many times its size."""
    run, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            run.append(words_of(text))
            size += len(text or "")
            if size >= BYTES_AT_ONCE:
                yield run
                run, size = [], 0
    if run:
        yield run


def _word_counts(words: Counter) -> pd.DataFrame:
    return pd.DataFrame({"kind": WORD, "key": np.fromiter(map(word_key, words), np.int64, len(words)),
                         "n": np.fromiter(words.values(), np.int64, len(words))})


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words: Counter = Counter()
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for split in _split_texts(batches):
        for one in split:
            words.update(one)
        words[END] += len(split)
        for data, starts in _chunks([_as_bytes(one) for one in split]):
            distinct, n = np.unique(_gram_codes(data, starts), return_counts=True)
            codes.append(distinct)
            counts.append(n)
        if sum(map(len, codes[1:])) > max(COUNTED_AT_ONCE, len(codes[0])):
            codes, counts = ([x] for x in _merged(codes, counts))
        if len(words) > COUNTED_AT_ONCE:
            yield _word_counts(words)
            words.clear()
    yield _word_counts(words)
    codes, counts = _merged(codes, counts)
    yield pd.DataFrame({"kind": GRAM, "key": codes, "n": counts})


def count_corpus(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each word and each byte with its context occurs in all of ``docs``."""
    counted = docs.select("text").mapInPandas(_count, "kind int, key long, n long")
    return materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    z = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - shift


_FEW = np.arange(1 << 16)
_GAMMA_OF_FEW = {0.5: _log_gamma(_FEW + 0.5), 1.0: _log_gamma(_FEW + 1.0)}


def _log_gamma_from(counts: np.ndarray, more: float) -> np.ndarray:
    """``_log_gamma(counts + more)``, looked up where counts are small."""
    found = _GAMMA_OF_FEW[more][np.minimum(counts, len(_FEW) - 1)]
    many = np.flatnonzero(counts >= len(_FEW))
    found[many] = _log_gamma(counts[many] + more)
    return found


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma_from(zeros, 0.5) + _log_gamma_from(ones, 0.5) - _log_gamma_from(zeros + ones, 1.0) - np.log(np.pi)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


class _Level(NamedTuple):
    """All contexts of one length, each with the bytes that follow it, in order of ``codes``."""

    codes: np.ndarray  # context and next byte, laid out as by _gram_codes
    counts: np.ndarray
    rest: np.ndarray  # the part of counts that no node of a longer context has
    has_node: np.ndarray
    shorter: np.ndarray  # place in the level above: the context without its earliest byte


def _levels(codes: np.ndarray, counts: np.ndarray, rest: np.ndarray, number: int) -> tuple[list[_Level], tuple]:
    """``number`` levels, the last one given, and the codes, counts and rest of the level above them."""
    levels: list[_Level] = []
    for _ in range(number):
        starts = np.flatnonzero(np.diff(codes >> 8, prepend=-1))
        has_node = np.repeat(np.add.reduceat(counts, starts) >= LEAST_SEEN, np.diff(starts, append=len(codes)))
        above, shorter = np.unique((codes >> 16 << 8) | (codes & 255), return_inverse=True)
        levels.insert(0, _Level(codes, counts, rest, has_node, shorter))
        total, inner = (np.bincount(shorter, weights=n).astype(np.int64) for n in (counts, counts * has_node))
        codes, counts, rest = above, total, total - inner
    return levels, (codes, counts, rest)


class _Decisions:
    """One of a byte's eight decisions at a level: one entry per context and bits decided before."""

    def __init__(self, level: _Level, bit: int):
        new = np.diff(level.codes >> (8 - bit), prepend=-1) != 0
        self.starts, self.of_code = np.flatnonzero(new), np.cumsum(new) - 1
        self.one = (level.codes >> (7 - bit)) & 1
        self.has_node, self.shorter = level.has_node[self.starts], level.shorter[self.starts]
        self.own, self.rest = ([np.add.reduceat(n * side, self.starts) for side in (1 - self.one, self.one)]
                               for n in (level.counts, level.rest))


def _weigh(levels: list[_Decisions], below: np.ndarray | float) -> np.ndarray:
    """Set ``stop``, the weight of each node's own estimate, from the last level up.

    ``below`` is the log evidence of the nodes under the last level; that of the first level is returned.
    """
    for upper, level in zip([*levels[-2::-1], None], levels[::-1]):
        alone = _block_probability(*level.own)
        both = np.logaddexp(alone, _block_probability(*level.rest) + below) - np.log(2)
        level.stop = np.exp(alone - np.log(2) - both)
        below = np.where(level.has_node, both, 0)
        if upper:
            below = np.bincount(upper.of_code[level.shorter], weights=below, minlength=len(upper.starts))
    return below


def _names(codes: np.ndarray, bit: int) -> np.ndarray:
    """The context and, in the place of the next byte, a number for the decision and the bits before it."""
    return (codes >> 8 << 8) | (1 << bit) | ((codes & 255) >> (8 - bit))


def _part(code, parts: int):
    """The part of the trees that holds a code (array or column), by its ``SHARED_DEPTH + 1`` nearest bytes."""
    shift = 8 * (DEPTH - SHARED_DEPTH)
    if isinstance(code, np.ndarray):
        return (code >> shift) * 2654435761 % (1 << 31) % parts
    return F.shiftright(code, shift) * F.lit(2654435761) % F.lit(1 << 31) % F.lit(parts)


def _evidence(grams: pd.DataFrame) -> pd.DataFrame:
    """What the shared contexts need to know of one part of the trees."""
    grams = grams.sort_values("key")
    counts = grams["n"].to_numpy()
    levels, (codes, total, rest) = _levels(grams["key"].to_numpy(), counts, counts, DEPTH - SHARED_DEPTH)
    found = [pd.DataFrame({"name": codes, "n": total, "rest": rest, "evidence": 0.0})]
    for bit in range(8):
        decisions = [_Decisions(level, bit) for level in levels]
        above = codes[decisions[0].shorter]
        found.append(pd.DataFrame({"name": _names(above, bit), "n": 0, "rest": 0, "evidence": _weigh(decisions, 0.0)}))
    return pd.concat(found).groupby("name", as_index=False).sum()


def shared_contexts(grams: DataFrame) -> pd.DataFrame:
    """``name, n, rest, evidence`` of the contexts of ``SHARED_DEPTH`` bytes, from rows ``part, key, n``."""
    return grams.groupBy("part").applyInPandas(_evidence, "name long, n long, rest long, evidence double").groupBy(
        "name").agg(*(F.sum(c).alias(c) for c in ("n", "rest", "evidence"))).orderBy("name").toPandas()


def byte_chances(grams: pd.DataFrame, asked: np.ndarray, shared: pd.DataFrame) -> np.ndarray:
    """log10 probability of each asked code's byte after its context; all codes are of one part."""
    codes = np.union1d(grams["key"].to_numpy(np.int64), asked)
    counts = np.zeros(len(codes), np.int64)
    counts[np.searchsorted(codes, grams["key"])] = grams["n"]
    deep, (above, *_) = _levels(codes, counts, counts, DEPTH - SHARED_DEPTH)
    names, evidence = shared["name"].to_numpy(np.int64), np.append(shared["evidence"].to_numpy(float), 0)
    seen = shared[shared["n"] > 0]
    top_codes = np.union1d(seen["name"].to_numpy(np.int64), above)
    top_counts = np.zeros((2, len(top_codes)), np.int64)
    top_counts[:, np.searchsorted(top_codes, seen["name"])] = seen[["n", "rest"]].to_numpy().T
    top, _ = _levels(top_codes, *top_counts, SHARED_DEPTH + 1)
    deep[0] = deep[0]._replace(shorter=np.searchsorted(top_codes, above)[deep[0].shorter])
    found = np.zeros(len(codes))
    for bit in range(8):
        upper, lower = ([_Decisions(level, bit) for level in levels] for levels in (top, deep))
        _weigh(lower, 0.0)
        wanted = _names(top_codes[upper[-1].starts], bit)
        place = np.searchsorted(names, wanted)
        place[np.append(names, -1)[place] != wanted] = len(names)
        _weigh(upper, evidence[place])
        here, open_, one, of_code = np.zeros(1), np.ones(1), np.full(1, 0.5), np.zeros(256, np.int64)
        for level in (*upper, *lower):
            parent = of_code[level.shorter]
            here = here[parent] + open_[parent] * level.stop * _estimate(*level.own)
            open_ = open_[parent] * (1 - level.stop)
            one = np.where(level.has_node, here + open_ * _estimate(*level.rest), one[parent])
            of_code = level.of_code
        one = one[of_code]
        found += np.log10(np.where(lower[-1].one == 1, one, 1 - one))
    return found[np.searchsorted(codes, asked)]


def _distinct_codes(texts: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of some texts in order of their parts, these parts, and the place of each byte's code."""
    place, codes = pd.factorize(np.concatenate([_gram_codes(*chunk) for chunk in _chunks(texts)]))
    part = _part(codes, parts)
    order = np.lexsort((codes, part))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return codes[order], part[order], rank[place]


def score_documents(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """Likelihood of every row's text under the words and contexts of ``learned``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` with log10 probabilities: of single
    words (``base_score``), and of the whole text by context-tree weighting (``score``). ``bits_per_byte`` is the
    code length that ``score`` gives each scored byte. A NULL text counts as empty; it has one token, the end.
    Repeated rows are scored once each.

    Vocabulary and contexts grow with the corpus, so they are never broadcast. Documents are dealt into
    blocks, and each block is handed the counts of its own words and the chances of its own bytes. A part
    of the trees answers for ``BYTES_PER_PART`` of text at once, times the number of parts. For more text it is copied, so
    that no task gets the questions of all blocks.
    """
    spark = docs.sparkSession
    counts = count_corpus(learned)
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    mass = np.log10(tokens + SMOOTHING * (distinct + 1))
    blocks = block_count(docs, BLOCK_BYTES)
    grams = counts.where(F.col("kind") == GRAM)
    parts = LEAST_PARTS + grams.count() // CODES_PER_PART
    grams = grams.select(_part(F.col("key"), parts).alias("part"), "key", "n")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    turns = 1 + size // (BYTES_PER_PART * parts)
    shared = spark.sparkContext.broadcast(shared_contexts(grams))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def vocabulary(group: pd.DataFrame) -> pd.DataFrame:
        known = {word for text in group["text"] for word in words_of(text)} | {END}
        return pd.DataFrame({"block": group["block"].iloc[0], "key": [word_key(w) for w in known]})

    def contexts(group: pd.DataFrame) -> pd.DataFrame:
        codes, part, _ = _distinct_codes([_as_bytes(words_of(text)) for text in group["text"]], parts)
        held, starts = np.unique(part, return_index=True)
        return pd.DataFrame({"block": group["block"].iloc[0], "part": held,
                             "codes": [c.tobytes() for c in np.split(codes, starts[1:])]})

    def chances(grams: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"block": [], "part": [], "chances": []})
        codes = [np.frombuffer(c, np.int64) for c in asked["codes"]]
        distinct = np.unique(np.concatenate(codes))
        found = byte_chances(grams, distinct, shared.value).astype(np.float32)
        return asked[["block", "part"]].assign(chances=[found[np.searchsorted(distinct, c)].tobytes() for c in codes])

    def score(group: pd.DataFrame, handed: pd.DataFrame) -> pd.DataFrame:
        counted = handed[handed["part"] < 0]
        count_of = dict(zip(counted["key"], counted["n"]))
        seen: dict[bytes, int] = {}
        rows, texts = [], []
        for text in group["text"]:
            split = words_of(text)
            texts.append(_as_bytes(split))
            found = [seen[w] if w in seen else seen.setdefault(w, count_of.get(word_key(w), 0)) for w in (*split, END)]
            number = np.array(found)
            rows.append((len(found), int((number > 0).sum()), np.log10(number + SMOOTHING).sum() - len(found) * mass))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score"])
        by_part = handed[handed["part"] >= 0].sort_values("part")["chances"]
        chance = np.frombuffer(b"".join(by_part), np.float32)[_distinct_codes(texts, parts)[2]]
        lengths = np.array([len(text) for text in texts])
        total = np.add.reduceat(chance, np.cumsum(lengths) - lengths, dtype=np.float64)
        return out.assign(doc_id=group["doc_id"].astype("Int64").to_numpy(), train_tokens=tokens, score=total,
                          bits_per_byte=-total / lengths / np.log10(2))[
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]]

    by_block = dealt.groupBy("block")
    vocabularies = by_block.applyInPandas(vocabulary, "block long, key long").join(words, "key")
    asked = by_block.applyInPandas(contexts, "block long, part long, codes binary")
    copies = grams.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
    answers = copies.groupBy("part", "turn").cogroup(
        asked.withColumn("turn", F.col("block") % turns).groupBy("part", "turn")).applyInPandas(
        chances, "block long, part long, chances binary")
    # Numbers instead of NULL: pandas would turn the keys into floating-point numbers.
    handed = vocabularies.selectExpr("block", "key", "n", "-1L AS part", "CAST(NULL AS BINARY) AS chances").union(
        answers.selectExpr("block", "0L AS key", "0L AS n", "part", "chances"))
    return by_block.cogroup(handed.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
               "bits_per_byte double")


def run_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of all ``documents``; a tenth of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, docs.where(fold("doc_id", 10) != 0))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")
