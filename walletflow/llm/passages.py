"""Passages that occur more than once in a corpus, by a sparse suffix array.

Of all positions in the texts only content-selected ones are kept: in every run of
``WINDOW`` positions the one whose next words have the smallest hash. Equal passages thus
select equal positions. The kept suffixes are sorted by their first ``SEED_WORDS`` words, then by all words
around them in which a passage through that position could lie. Neighbours that agree in both repeat
each other. Where equal seeds stand in different surroundings, every passage of ``MIN_WORDS`` words through the position is
sorted and compared by itself. Overlapping matches form one match, which is finally extended word
by word to the left and to the right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh32_intdigest, xxh64_intdigest

from walletflow.llm.corpus import materialize, read_table

MIN_WORDS = 50
WINDOW = 21
SEED_WORDS = MIN_WORDS - WINDOW + 1
ORDER_WORDS = 4
MARGIN_WORDS = 32
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, put together from runs of doubling length."""
    runs, power, done, out = words, 1, 0, None
    while True:
        if width & power:
            part = runs[done:len(words) - width + 1 + done]
            out = part if out is None else out * np.uint64(0x9E3779B97F4A7C15) + part
            done += power
        if done == width:
            return out ^ (out >> np.uint64(29))
        runs = runs[:-power] * np.uint64(0xD6E8FEB86659FD93) + runs[power:]
        power *= 2


def selected_positions(words: list[bytes]) -> np.ndarray:
    """Kept positions of a text, with hashes of the ``SEED_WORDS`` words from each and of its surroundings.

    One column per position. The surroundings are the words of all passages through the seed: up to ``WINDOW - 1``
    before the position and ``MIN_WORDS`` from it on. The last row is how many of the latter the text has.
    """
    if len(words) < MIN_WORDS:
        return np.zeros((4, 0), np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    seeds = _run_hashes(hashes, SEED_WORDS)
    order = _run_hashes(hashes, ORDER_WORDS)[:len(seeds)] * np.uint64(0xBF58476D1CE4E5B9)
    windows = np.lib.stride_tricks.sliding_window_view(order, WINDOW)
    kept = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    around = _run_hashes(np.pad(hashes, (WINDOW - 1, MIN_WORDS)), WINDOW - 1 + MIN_WORDS)
    return np.stack([kept, seeds[kept].view(np.int64), around[kept].view(np.int64), np.minimum(MIN_WORDS, len(words) - kept)])


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [selected_positions((text or "").encode().split()) for text in batch["text"]]
        pos, seed, around, right = np.concatenate(found, axis=1)
        yield pd.DataFrame({"seed": seed, "around": around, "pos": pos, "right": right,
                            "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [f.shape[1] for f in found])})


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of all runs of ``MIN_WORDS`` words through the seeds at the asked positions."""
    for batch in batches:
        for doc_id, text, asked in zip(batch["doc_id"], batch["text"], batch["asked"]):
            hashes = np.fromiter(map(xxh64_intdigest, text.encode().split()), dtype=np.uint64)
            starts = np.unique(np.asarray(asked, dtype=np.int64)[:, None] - np.arange(WINDOW))
            starts = starts[(starts >= 0) & (starts <= len(hashes) - MIN_WORDS)]
            yield pd.DataFrame({"run": _run_hashes(hashes, MIN_WORDS)[starts].view(np.int64), "doc_id": doc_id, "pos": starts})


def _sorted_ranges(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` in order of ``keys``, document and position, each with the one before it as ``other``.

    The order is cut into ranges of even size, through groups of equal keys too. A range's first row gets the last one of the
    range before; ``next_key`` is the first key of the range behind. Repeated rows stay once.
    """
    order = [*keys, "doc_id", "pos"]
    ranges = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("part", F.spark_partition_id()), name)
    this, along = F.struct(*order), Window.partitionBy("part").orderBy(*order)
    # One row per range.
    borders = ranges.groupBy("part").agg(F.min(this).alias("low"), F.max(this).alias("high")).select(
        "part", F.lag("high").over(Window.orderBy("part")).alias("edge"),
        F.lead(F.col("low")[keys[0]]).over(Window.orderBy("part")).alias("next_key"))
    found = ranges.withColumn("before", F.lag(this).over(along)).where("before IS NULL OR before <> struct({})".format(", ".join(order)))
    return found.join(F.broadcast(borders), "part").withColumn("other", F.coalesce("before", "edge")).drop("before").where(
        F.col("other").isNull() | (F.col("other") != this))


def _links(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id, other_doc, shift, first, after``: words of a document that are equal in the one before it in some order."""
    ranges = _sorted_ranges(suffixes, ["seed", "around"], "suffixes")
    alike = F.coalesce(F.expr("other.seed = seed AND other.around = around"), F.lit(False))
    group = Window.partitionBy("part", "seed")
    mixed = (F.min("around").over(group) != F.max("around").over(group)) | F.coalesce(
        F.col("edge.seed") == F.col("seed"), F.lit(False)) | F.coalesce(F.col("next_key") == F.col("seed"), F.lit(False))
    marked = materialize(ranges.withColumn("alike", alike).withColumn("mixed", mixed).where("alike OR mixed").select(
        "doc_id", "pos", "right", "alike", F.col("other.doc_id").alias("other_doc"), F.col("other.pos").alias("other_pos")), "repeats")
    same = marked.where("alike").select("doc_id", "other_doc", (F.col("pos") - F.col("other_pos")).alias("shift"), F.greatest(
        F.col("pos") - (WINDOW - 1), F.lit(0)).alias("first"), (F.col("pos") + F.col("right")).alias("after"))
    # Of equal surroundings only the first one is compared with others.
    asked = marked.where("NOT alike").groupBy("doc_id").agg(F.collect_list("pos").alias("asked"))
    runs = materialize(texts.where("text IS NOT NULL").join(asked, "doc_id").mapInPandas(
        _windows, "run long, doc_id long, pos long"), "asked-runs")  # both sampled and sorted
    partly = _sorted_ranges(runs, ["run"], "runs").where("other.run = run").select(
        "doc_id", F.col("other.doc_id").alias("other_doc"), (F.col("pos") - F.col("other.pos")).alias("shift"),
        F.col("pos").alias("first"), (F.col("pos") + MIN_WORDS).alias("after"))
    return same.unionByName(partly)


def _matches(links: DataFrame) -> DataFrame:
    """Links at the same distance that touch or overlap as one match: words ``first`` to ``after``."""
    same = Window.partitionBy("doc_id", "other_doc", "shift").orderBy("first")
    gap = F.col("first") > F.max("after").over(same.rowsBetween(Window.unboundedPreceding, -1))
    return (links.withColumn("gap", F.coalesce(gap.cast("int"), F.lit(0))).withColumn("run", F.sum("gap").over(same))
            .groupBy("doc_id", "other_doc", "shift", "run")
            .agg(F.min("first").alias("first"), F.max("after").alias("after")).drop("run"))


def _margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, ends in zip(batch["text"], batch["ends"]):
            words = (text or "").encode().split()
            for end in ends:
                before = words[max(0, end["first"] - MARGIN_WORDS):end["first"]][::-1]
                behind = words[end["after"]:end["after"] + MARGIN_WORDS]
                rows.append((end["match"], end["own"], [xxh32_intdigest(w) for w in before],
                             [xxh32_intdigest(w) for w in behind]))
        yield pd.DataFrame(rows, columns=["match", "own", "before", "behind"])


def _common(side: str) -> F.Column:
    """Number of leading equal words of both texts on one side of a match."""
    return F.expr(f"""array_position(array_append(
        zip_with(a.{side}, b.{side}, (x, y) -> coalesce(x = y, false)), false), false) - 1""")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that occur before, in this or another document.

    Returns ``doc_id, first_word, n_words, other_doc_id, other_first_word`` (positions from 0), one row
    per match with a neighbour. The first occurrence of a passage is
    only named as the other one. All words of such passages are found. A match is followed for
    ``MARGIN_WORDS`` words beyond its surroundings; where it goes on, the words there belong to further matches.

    NULL and short texts hold no passages. Repeated rows of a document count once. Rows
    without ``doc_id`` take no part, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    suffixes = texts.mapInPandas(_suffixes, "seed long, around long, pos long, right long, doc_id long")
    matches = materialize(_matches(_links(suffixes, texts)).withColumn("match", F.monotonically_increasing_id()), "matches")
    ends = matches.select("doc_id", "match", F.lit(True).alias("own"), "first", "after").union(
        matches.select("other_doc", "match", F.lit(False), F.expr("first - shift"), F.expr("after - shift")))
    asked = ends.groupBy("doc_id").agg(F.collect_list(F.struct("match", "own", "first", "after")).alias("ends"))
    margins = texts.join(asked, "doc_id").mapInPandas(
        _margins, "match long, own boolean, before array<long>, behind array<long>").dropDuplicates(["match", "own"])
    margins = materialize(margins, "margins")
    sides = margins.where("own").alias("a").join(margins.where("NOT own").alias("b"), "match").select(
        "match", _common("before").alias("left"), _common("behind").alias("right"))
    return matches.join(sides, "match").withColumn("first_word", F.expr("first - left")).withColumn(
        "n_words", F.expr("after + right - first_word")).where(F.col("n_words") >= MIN_WORDS).select(
        "doc_id", "first_word", "n_words", F.col("other_doc").alias("other_doc_id"),
        F.expr("first_word - shift").alias("other_first_word"))


def _without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    def cut(text: str, spans) -> str:
        starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
        kept, at = [], 0
        for first, after in sorted((s["first_word"], s["after"]) for s in spans):
            kept.append(text[at:max(at, starts[first])])
            at = max(at, starts[after])
        return "".join(kept) + text[at:]
    return pd.Series([cut(t, c) for t, c in zip(texts, cuts)], dtype=object)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first.

    Documents that lose all their words go; documents that had none stay. A column ``n_chars`` follows the
    new length. Repeated rows of a document all keep the same text.
    """
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct(
        "first_word", (F.col("first_word") + F.col("n_words")).alias("after"))).alias("_cuts"))
    joined = docs.join(found.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    cut = joined.where("_cuts IS NOT NULL").withColumn("text", pandas_udf(_without, "string")("text", "_cuts")).where(
        F.col("text").rlike(_WORD.pattern))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.where("_cuts IS NULL").unionByName(cut).select(docs.columns)


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
