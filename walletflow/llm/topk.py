"""Exact top-k inner products with a bit-sliced index.

The index stores a block of vectors as bitmaps: one per attribute and bit, with one
position per vector. A query's scores for the whole block arise by adding those bitmaps
with carries, which gives the bitmaps of the scores. The best rows are then selected from
the most significant bitmap downward; rows that are still equal after the last one are
tied, and the smallest ids among them fill the remaining places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletflow.llm.corpus import materialize, read_table

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
QUERIES_AT_ONCE = 64
LARGEST = 1 << 61

_INDEX = "dim int, bits int, ids binary, lows binary, slices binary"
_QUERIES = "dim int, query_ids binary, weights binary"


def quantise(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or NULL for a vector that takes no part."""
    return F.expr(f"""CASE WHEN forall({vector}, x -> x IS NOT NULL AND NOT isnan(x)
                                       AND abs({scale} * double(x)) < {LARGEST})
                      THEN transform({vector}, x -> floor({scale} * double(x))) END""")


def _matrices(batches: Iterator[pd.DataFrame], rows: int):
    """``(dim, ids, values)`` of up to ``rows`` vectors of equal length each, sorted by id."""
    for batch in batches:
        for dim, group in batch.groupby(batch["v"].map(len)):
            group = group.sort_values("id", kind="stable")
            for i in range(0, len(group), rows):
                part = group[i:i + rows]
                yield dim, part["id"].to_numpy(np.int64), np.array(part["v"].tolist(), dtype=np.int64).reshape(-1, dim)


def _sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for dim, ids, values in _matrices(batches, BLOCK_ROWS):
        lows = values.min(axis=0)
        above = np.zeros((dim, -(-len(ids) // 64) * 64), dtype=np.int64)
        above[:, :len(ids)] = (values - lows).T
        bits = int(above.max(initial=0)).bit_length()
        slices = [np.packbits((above >> b) & 1, axis=1, bitorder="little").tobytes() for b in range(bits)]
        yield pd.DataFrame({"dim": [dim], "bits": [bits], "ids": [ids.tobytes()],
                            "lows": [lows.tobytes()], "slices": [b"".join(slices)]})


def _query_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for dim, ids, values in _matrices(batches, BLOCK_QUERIES):
        yield pd.DataFrame({"dim": [dim], "query_ids": [ids.tobytes()],
                            "weights": [values.tobytes()]})


def add_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bitmaps of ``sum(|w| * a)`` per query, least significant first: [bit, query, word].

    ``slices`` is [bit, attribute, word]. Under a negative weight the attribute's complement
    is added, which turns every term into a sum of non-negative numbers.
    """
    bits, dim, words = slices.shape
    size = np.abs(weights)
    longest = int(size.max(initial=0)).bit_length()
    total = np.zeros((bits + longest + dim.bit_length(), len(weights), words), dtype=np.uint64)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    for attribute in range(dim):
        flip = np.where(weights[:, attribute] < 0, ones, np.uint64(0))[:, None]
        terms = slices[:, attribute, None, :] ^ flip
        for shift in range(longest):
            used = np.where((size[:, attribute] >> shift) & 1, ones, np.uint64(0))[:, None]
            if not used.any():
                continue
            carry = np.zeros((len(weights), words), dtype=np.uint64)
            for bit in range(bits):
                row, term = total[shift + bit], terms[bit] & used
                either = row ^ term
                row &= term
                row |= either & carry
                carry, total[shift + bit] = row.copy(), either ^ carry
            for row in total[shift + bits:]:
                if not carry.any():
                    break
                carried = row & carry
                row ^= carry
                carry = carried
    return total


def select_top(total: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps [query, word] of the rows surely among the best ``k`` and of those tied for the rest."""
    sure, open_ = np.zeros_like(candidates), candidates.copy()
    for bitmap in total[::-1]:
        high = open_ & bitmap
        enough = (np.bitwise_count(sure | high).sum(axis=1, dtype=np.int64) >= k)[:, None]
        sure = np.where(enough, sure, sure | high)
        open_ = np.where(enough, high, open_ & ~bitmap)
    return sure, open_


def _scores(row, k: int) -> Iterator[pd.DataFrame]:
    ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
    lows, words = np.frombuffer(row.lows, np.int64), -(-len(ids) // 64)
    slices = np.frombuffer(row.slices, np.uint64).reshape(row.bits, row.dim, words)
    weights = np.frombuffer(row.weights, np.int64).reshape(len(query_ids), row.dim)
    filled = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
    for i in range(0, len(query_ids), QUERIES_AT_ONCE):
        own, weight = query_ids[i:i + QUERIES_AT_ONCE], weights[i:i + QUERIES_AT_ONCE]
        total = add_slices(slices, weight)
        candidates = np.tile(filled, (len(own), 1))
        for q, (a, b) in enumerate(zip(np.searchsorted(ids, own), np.searchsorted(ids, own, "right"))):
            for place in range(a, b):
                candidates[q, place // 64] &= ~np.uint64(1 << (place % 64))
        # What complements and lowest values have shifted each query's sums by.
        offset = weight @ lows + np.where(weight < 0, weight, 0).sum(axis=1) * ((1 << row.bits) - 1)
        sure, tied = select_top(total, candidates, k)
        for q, query in enumerate(own):
            best, rest = (np.flatnonzero(np.unpackbits(m[q].view(np.uint8), bitorder="little")) for m in (sure, tied))
            places = np.concatenate([best, rest[:k - len(best)]])
            value = sum((((total[b, q, places // 64] >> (places % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
                         << b for b in range(min(64, len(total)))), np.zeros(len(places), np.int64))
            yield pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": value + offset[q]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all ``vectors`` but its own.

    Both tables hold ids and vectors; components count as ``floor(scale * x)``, and a long must hold every product. Returns
    ``query_id, rank, vec_id, score``, ties in order of ``vec_id``. Vectors that are NULL or hold
    NULL, non-finite or components that a long cannot hold once scaled take no part, and only
    vectors of equal length are compared. A query sees no row with its own id, repeated or
    not. Rows without an id take no part.

    Every block of queries meets every block of the index in its own row, dealt over the
    cluster, so a task holds one block of each whatever their number.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("id"), quantise(embedding, scale).alias("v")).where(
            "id IS NOT NULL AND v IS NOT NULL")

    index = materialize(rows(vectors).mapInPandas(_sliced, _INDEX)
                        .withColumn("block", F.monotonically_increasing_id()), "bit-slices")
    asked = materialize(rows(queries).mapInPandas(_query_blocks, _QUERIES)
                        .withColumn("query_block", F.monotonically_increasing_id()), "query-blocks")
    pairs = index.select("block", "dim").join(asked.select("query_block", "dim"), "dim")
    met = (pairs.join(index, ["block", "dim"]).join(asked, ["query_block", "dim"])
           .repartition(max(1, pairs.count()), "block", "query_block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield from _scores(row, k)

    found = met.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all ``embeddings``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
