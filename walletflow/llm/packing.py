"""Packing documents into training sequences as a cutting-stock problem.

Documents are cut into full sequences and one shorter rest. The rests' lengths, rounded up
to a grid, form a histogram of bounded size. A linear program over patterns (which lengths
share a sequence) covers the histogram with as few sequences as possible; new patterns come
from a knapsack over the program's prices. Whole multiples of the patterns are then dealt
to the documents by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletflow.llm.corpus import materialize, read_table
from walletflow.llm.tokens import library_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
GRID_TOKENS = 8
END_OF_TEXT = 1
SALTS = 256
PIECES_AT_ONCE = 500  # handed on before more are cut, so that a task holds few ids
MOST_PIVOTS = 20_000
GAP = 1e-3
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids: ``doc_id, start, length, doc_tokens, ids`` (packed).

    Each document's ids are followed by the end-of-text id, so an empty or NULL text has one id.
    """
    end = END_OF_TEXT.to_bytes(4, "little")

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, rows = library_encoder(ranks_path), []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for start in range(0, len(ids) // 4, sequence_tokens):
                    piece = ids[4 * start:4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, len(ids) // 4, piece))
                    if len(rows) == PIECES_AT_ONCE:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, _PIECES)


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..capacity that fits, by dynamic programming."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = value[room - 1::-1] + prices[:room]
        choice = int(options.argmax())
        if options[choice] > value[room - 1] + 1e-12:
            value[room], last[room] = options[choice], choice + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(capacity, dtype=np.int64), capacity
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(value[capacity]), pattern


def fractional_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns [row, size - 1] and how often to use each, minimising the number of sequences.

    ``demand[i]`` counts the pieces of size ``i + 1``; sequences hold ``len(demand)``.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand)
    fits = capacity // (sizes + 1)
    patterns = np.zeros((len(sizes), capacity), dtype=np.int64)
    patterns[np.arange(len(sizes)), sizes] = fits
    inverse, amount = np.diag(1 / fits), demand[sizes] / fits
    for _ in range(MOST_PIVOTS):
        prices = np.zeros(capacity)
        prices[sizes] = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), capacity)
        if value <= 1 + GAP:  # the optimum is at least this program divided by value
            break
        change = inverse @ pattern[sizes]
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        amount = np.maximum(amount - step * change, 0)
        amount[leaves] = step
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        patterns[leaves] = pattern
    return patterns, amount


def whole_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` that use up ``demand`` exactly.

    The program's amounts are rounded down; the few pieces left are put together largest first.
    """
    if not demand.any():
        return []
    patterns, amount = fractional_patterns(demand)
    left, chosen = demand.copy(), []
    for pattern, times in zip(patterns, np.floor(amount + 1e-6).astype(np.int64)):
        used = pattern > 0
        times = int(min(times, (left[used] // pattern[used]).min()))
        if times:
            left -= times * pattern
            chosen.append((times, pattern))
    while left.any():
        pattern, room = np.zeros_like(demand), len(demand)
        for size in np.flatnonzero(left)[::-1] + 1:
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        chosen.append((times, pattern))
    return chosen


def _places(patterns: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Which ranks of each size go to which sequences: one row per pattern and size in it."""
    rows, sequence, taken = [], 0, {}
    for times, pattern in patterns:
        position = 0
        for size in np.flatnonzero(pattern)[::-1] + 1:
            uses = int(pattern[size - 1])
            first = taken.get(size, 0)
            taken[size] = first + times * uses
            rows.append((int(size), first, taken[size], uses, sequence, position))
            position += uses
        sequence += times
    return pd.DataFrame(rows, columns=["size", "first", "after", "uses", "sequence", "position"])


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, grid: int = GRID_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each within its sequence.

    Needs columns ``doc_id, start, length`` with lengths from 1 to ``sequence_tokens``; others are kept,
    but for earlier values of the two new ones.
    Pieces fill a sequence without gaps from offset 0. Rounding lengths up to ``grid`` costs
    less than ``grid`` tokens of padding a piece. Repeated rows are packed once each.

    Only the histogram of lengths reaches the driver. Ranks within a length are counted in
    salted parts, so a length that very many pieces share is spread over the cluster.
    """
    spark = pieces.sparkSession
    sized = materialize(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), "doc_id", "start", "length", F.ceil(F.col("length") / grid).cast("int").alias("_size"),
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int").alias("_salt")), "pieces")
    parts = sized.groupBy("_size", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_size", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), "_n")
    demand = np.zeros(-(-sequence_tokens // grid), dtype=np.int64)
    for size, count in parts.groupBy("_size").agg(F.sum("_n")).collect():
        demand[size - 1] = count
    places = spark.createDataFrame(
        _places(whole_patterns(demand)),
        "size int, first long, after long, uses long, sequence long, position long")
    within = Window.partitionBy("_size", "_salt").orderBy("doc_id", "start")
    ranked = sized.withColumn("_rank", F.row_number().over(within) - 1).join(
        parts.drop("_n"), ["_size", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # At most a few rows per length and pattern, both bounded by the grid.
    placed = ranked.join(F.broadcast(places), (F.col("_size") == F.col("size")) & (F.col("_rank") >= F.col("first"))
                         & (F.col("_rank") < F.col("after")))
    numbered = placed.withColumns({
        "sequence_id": F.expr("sequence + (_rank - first) div uses"),
        "_position": F.expr("position + (_rank - first) % uses")})
    earlier = Window.partitionBy("sequence_id").orderBy("_position").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "piece.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All documents packed: one row per piece with a checksum of its ids."""
    pieces = cut_documents(docs, ranks_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
