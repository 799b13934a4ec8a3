"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed under their nearest centroid, in one inverted list each. What remains
beside the centroid is cut into short subspaces and stored as one code word each. A vector looks
for its neighbours in all lists it lies close to: distances to the code words are tabulated
once and added up per code. Whatever might be near enough by these sums is compared exactly.

Vectors very close to a centroid form the core of its list. Any two of them are similar
enough by the triangle inequality, so a large group of near copies is counted without comparing its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from walletflow.llm.components import connected_components
from walletflow.llm.corpus import materialize, read_table

MOST_LISTS = 8192
SAMPLE_PER_LIST = 32
SUBSPACE_ENTRIES = 4
CODE_WORDS = 16
# A neighbour lies off in a random direction, so towards any border it moves by about its distance over
# the root of the number of entries. Lists are searched whose border is at most this many such steps away.
PROBED_STEPS = 1.25
INDEX_ROWS = 1024
QUERY_ROWS = 4096
QUERIES_AT_ONCE = 256
ROUNDING = 1e-6


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(points: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """Cluster means, largest cluster first."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(passes):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres[np.argsort(-sizes, kind="stable")]


@dataclass
class Quantiser:
    """Centroids and code words for vectors of one length, learnt from a sample.

    Part ``2 * i`` holds the vectors of list ``i`` outside its core, part ``2 * i + 1`` the core.
    """

    reach: float
    first_list: int
    centroids: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int, reach: float, first_list: int) -> Quantiser:
        kept = np.zeros((0, sample.shape[1]))
        for centre in _k_means(sample, lists):
            # Centroids within one dense group would only cut it up.
            if not len(kept) or ((kept - centre) ** 2).sum(axis=1).min() > (reach / 2) ** 2:
                kept = np.vstack([kept, centre])
        rest = sample - kept[_nearest(sample, kept)]
        return cls(reach, first_list, kept, [_k_means(piece, CODE_WORDS) for piece in _pieces(rest)])

    def file(self, units: np.ndarray) -> pd.DataFrame:
        """Each vector's part, code, coding error and the parts in which it looks for neighbours."""
        squared = np.maximum(0, (self.centroids ** 2).sum(axis=1) - 2 * units @ self.centroids.T + 1)
        rows, own = np.arange(len(units)), squared.argmin(axis=1)
        nearest = squared[rows, own]
        between = np.sqrt(np.maximum(0, (self.centroids ** 2).sum(axis=1) + (self.centroids[own] ** 2).sum(axis=1)[:, None]
                                     - 2 * self.centroids[own] @ self.centroids.T))
        to_border = (squared - nearest[:, None]) / np.maximum(2 * between, ROUNDING)
        outer = to_border <= PROBED_STEPS * self.reach / np.sqrt(units.shape[1])
        outer[rows, own] = True
        core = np.sqrt(nearest) <= self.reach / 2 - ROUNDING
        inner = np.sqrt(squared) <= 1.5 * self.reach
        inner[rows[core], own[core]] = False
        probes = [(2 * np.flatnonzero(o) + 2 * self.first_list).tolist() + (2 * np.flatnonzero(i) + 2 * self.first_list + 1).tolist()
                  for o, i in zip(outer, inner)]
        rest = units - self.centroids[own]
        codes = np.stack([_nearest(piece, words) for piece, words in zip(_pieces(rest), self.words)], axis=1)
        coded = np.hstack([words[codes[:, i]] for i, words in enumerate(self.words)])
        return pd.DataFrame({"part": 2 * (own + self.first_list) + core, "code": [c.tobytes() for c in codes.astype(np.uint8)],
                             "error": np.linalg.norm(rest - coded, axis=1), "probes": probes})

    def distances(self, part: int, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each coded vector of a part to each query, from tables of the code words."""
        total = np.zeros((len(codes), len(queries)))
        rest = queries - self.centroids[part // 2 - self.first_list]
        for i, (piece, words) in enumerate(zip(_pieces(rest), self.words)):
            table = (words ** 2).sum(axis=1)[:, None] - 2 * words @ piece.T + (piece ** 2).sum(axis=1)
            total += table[codes[:, i]]
        return np.sqrt(np.maximum(0, total))


def _pieces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, -(-vectors.shape[1] // SUBSPACE_ENTRIES), axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a-b`` and the smallest node that each is connected to."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], low)
            np.minimum.at(label, end, low)
        label = label[label]
    return nodes, nodes[label]


def linked_vectors(vectors: DataFrame, similarity: float = 0.9, vec_id: str = "vec_id",
                   embedding: str = "embedding") -> DataFrame:
    """How many others each vector is linked to, and the group it belongs to.

    Vectors are linked at a cosine of ``similarity`` or more. Returns ``vec_id``, ``n_links`` and
    ``component_id``, the smallest id that can be reached over links, its own included. Every link is
    checked in double precision. Links can be missed where a vector lies several borders away from its
    neighbour's list; of random pairs at exactly the least similarity fewer than one in twenty are, of closer ones fewer.

    Vectors that are NULL, empty, zero or hold entries that are NULL or not finite link with nothing, and
    neither do vectors of different length. Rows without an id are left out. If an id
    occurs repeatedly, its smallest vector counts. Other columns are ignored.

    Centroids and code words are learnt from about `SAMPLE_PER_LIST` vectors a list, with one list per
    square root of the number of vectors but at most `MOST_LISTS`. Parts of lists with many vectors or many
    queries are cut into cells, which bounds what a task holds.
    """
    spark = vectors.sparkSession
    kind = "f8" if isinstance(vectors.schema[embedding].dataType.elementType, DoubleType) else "f4"
    reach = float(np.sqrt(2 - 2 * similarity))
    given = vectors.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"),
                                                           F.col(embedding).alias("v"))
    usable = F.expr("coalesce(forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
                    " AND exists(v, x -> x <> 0), false)")
    quantisers: dict[int, Quantiser] = {}
    for width, rows in sorted(given.where(usable).groupBy(F.size("v")).count().collect()):
        lists = min(MOST_LISTS, int(np.ceil(np.sqrt(rows))))
        every = max(1, rows // (lists * SAMPLE_PER_LIST))
        sample = given.where(usable & (F.size("v") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0)).toPandas()
        if len(sample):
            quantisers[width] = Quantiser.learn(
                _units(np.array(sample["v"].tolist())), lists, reach,
                sum(len(q.centroids) for q in quantisers.values()))

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, group in frame.groupby(frame["v"].map(len)):
                for i in range(0, len(group), INDEX_ROWS):
                    part = group[i:i + INDEX_ROWS]
                    raw = np.array(part["v"].tolist(), dtype=kind)
                    yield quantisers[width].file(_units(raw)).assign(vec_id=part["vec_id"].to_numpy(),
                                                                     v=[row.tobytes() for row in raw])

    once = materialize(given.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    index = materialize(once.where(usable).mapInPandas(
        filed, "vec_id long, part int, code binary, error double, probes array<int>, v binary"), "inverted-lists")

    # One row per part, so twice the number of lists at most.
    parts = index.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("first"))
    asked = index.select(F.explode("probes").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("queries"))
    cells = F.broadcast(materialize(parts.join(asked, "part").selectExpr(
        "part", f"CAST(ceil(size / {INDEX_ROWS}) AS INT) AS slices", f"CAST(ceil(queries / {QUERY_ROWS}) AS INT) AS rounds"),
        "cells"))
    cores = materialize(parts.where("part % 2 = 1"), "cores")
    core_names = {row.part: row.first for row in cores.collect()}

    def in_slice(count: str, vector: str) -> Column:
        return F.pmod(F.xxhash64(vector), F.col(count)).cast("int")

    stored = index.join(cells, "part").select(
        "part", in_slice("slices", "vec_id").alias("slice"), F.explode(F.expr("sequence(0, rounds - 1)")).alias("round"),
        "vec_id", "code", "error", "probes", "v")
    queries = index.select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"), F.col("part").alias("own"), F.explode("probes").alias("part")).join(cells, "part").select(
        "part", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), in_slice("rounds", "query_id").alias("round"),
        "query_id", "own", "query")

    def compare(key: tuple, near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        part, links = int(key[0]), []
        if len(near) and len(asking):
            stored_raw, query_raw = (np.frombuffer(b"".join(f), kind).reshape(len(f), -1)
                                     for f in (near["v"], asking["query"]))
            quantiser = quantisers[stored_raw.shape[1]]
            stored_units, codes = _units(stored_raw), np.frombuffer(b"".join(near["code"]), np.uint8).reshape(len(near), -1)
            ids, error = near["vec_id"].to_numpy(), near["error"].to_numpy()[:, None]
            owns, query_ids = asking["own"].to_numpy(dtype=np.int64), asking["query_id"].to_numpy()
            probed = np.concatenate([np.asarray(p, dtype=np.int64) + (i << 32) for i, p in enumerate(near["probes"])])
            for i in range(0, len(asking), QUERIES_AT_ONCE):
                units = _units(query_raw[i:i + QUERIES_AT_ONCE])
                open_ = quantiser.distances(part, units, codes) - error <= reach + ROUNDING
                rows = np.flatnonzero(open_.any(axis=1))
                a, b = np.nonzero((stored_units[rows] @ units.T >= similarity) & open_[rows])
                a, b = rows[a], b + i
                # Two vectors that look for each other count once, when the smaller id asks.
                twice = np.isin((a << 32) + owns[b], probed)
                keep = (ids[a] != query_ids[b]) & (~twice | (query_ids[b] < ids[a]))
                links.append((a[keep], b[keep]))
        if not sum(len(a) for a, _ in links):
            return pd.DataFrame({"vec_id": [], "name": [], "root": [], "n_links": []})
        a, b = map(np.concatenate, zip(*links))
        own_names, names = ids, query_ids.copy()
        if part % 2:
            own_names = np.full(len(ids), core_names[part])
        for place in np.flatnonzero(owns % 2):
            names[place] = core_names[owns[place]]
        nodes, roots = _spanning(own_names[a], names[b])
        found = pd.DataFrame({"vec_id": np.concatenate([ids, query_ids]), "name": np.concatenate([own_names, names]),
                              "n_links": np.concatenate([np.bincount(a, minlength=len(ids)), np.bincount(b, minlength=len(names))])})
        found = found[found["n_links"] > 0]
        return found.assign(root=roots[np.searchsorted(nodes, found["name"])])[["vec_id", "name", "root", "n_links"]]

    key = ["part", "slice", "round"]
    found = materialize(stored.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        compare, "vec_id long, name long, root long, n_links long"), "links")
    groups = materialize(connected_components(found.select(F.col("name").alias("a"), F.col("root").alias("b")).distinct()), "groups")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("found"))
    core_groups = F.broadcast(cores.join(groups, F.col("first") == F.col("node"), "left").select(
        "part", F.col("size").alias("core_size"), F.coalesce("component", "first").alias("core_component")))
    return (once.select("vec_id").join(index.select("vec_id", "part").join(core_groups, "part", "left"), "vec_id", "left")
            .join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", (F.coalesce("found", F.lit(0)) + F.coalesce(F.col("core_size") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("core_component", "component", "vec_id").alias("component_id")))


def run_vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, at a cosine of 0.9 or more; the first of each group is kept."""
    found = linked_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
