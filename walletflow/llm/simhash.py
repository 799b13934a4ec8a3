"""SimHash near-duplicate detection with multi-index hashing.

A text's fingerprint has 64 bits; each bit is the majority vote of that bit over the
hashes of all word shingles. Texts whose fingerprints differ in few bits are linked.
The search splits a fingerprint into segments so that two linked fingerprints differ in
at most one bit of some segment. Every fingerprint is filed under its segments and looks
up the one-bit neighbourhood of each segment; complete distances are then verified.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from walletflow.llm.components import connected_components
from walletflow.llm.corpus import materialize, read_table

HASH_SEED = 42
SHINGLES_AT_ONCE = 16384


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    votes = np.zeros(64, dtype=np.int64)
    while chunk := [xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        hashes = np.array(chunk, dtype=">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text_column, shingle_words: int = 3):
    """Column of fingerprints (long) of a text column; ASCII letters count as lower case."""
    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return fingerprints(text_column)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of segments of which one has at most one differing bit within ``max_bits``."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def similar_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints (column ``fp``) at ``max_bits`` or fewer differing bits."""
    segments = _segments(max_bits)
    parts = F.array(*(F.struct(F.lit(i).alias("segment"),
                               F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
                               .alias("value"), F.lit(width).alias("width"))
                      for i, (shift, width) in enumerate(segments)))
    filed = fingerprints.select("fp", F.explode(parts).alias("part")).select("fp", "part.*")
    # Of two values one bit apart, the one with that bit unset looks up the other: each pair is met once.
    raised = F.expr("transform(filter(sequence(0, width - 1), i -> getbit(value, i) = 0),"
                    " i -> value | shiftleft(1L, i))")
    probes = filed.select(F.col("fp").alias("a"), "segment", F.col("value").alias("own"),
                          F.explode(F.concat(F.array("value"), raised)).alias("value"))
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (
        (F.col("own") != F.col("value")) | (F.col("a") < F.col("b")))
    table = filed.select(F.col("fp").alias("b"), "segment", "value")
    return probes.join(table, ["segment", "value"]).where(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's fingerprint and the group it belongs to.

    Returns ``doc_id, fp, component_id``; the component is the smallest ``doc_id`` that
    can be reached over links of ``max_bits`` or fewer differing bits, the row's own
    included. Equal texts share a fingerprint and are handled as one, however many there
    are. NULL, empty and blank texts have fingerprint 0, linked like any other. Repeated
    rows come back once each; a NULL ``doc_id`` never names a group. Other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    classes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "fingerprint-classes")
    named = classes.where("first_doc IS NOT NULL")
    links = (similar_fingerprints(named, max_bits)
             .join(named.select(F.col("fp").alias("a"), F.col("first_doc").alias("doc_a")), "a")
             .join(named.select(F.col("fp").alias("b"), F.col("first_doc").alias("doc_b")), "b")
             .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    components = connected_components(links)
    labelled = classes.join(components, classes.first_doc == components.node, "left").select(
        "fp", F.coalesce("component", "first_doc").alias("component_id"))
    return rows.join(labelled, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each group only the row with the smallest ``doc_id`` stays.

    Rows without ``doc_id`` cannot be told apart and stay. Repeated rows of one document
    count as copies, so one of them stays.
    """
    kept = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_copies"))
    joined = docs.join(kept, "doc_id")
    once = joined.where("_copies = 1").drop("_copies")
    repeated = joined.where("_copies > 1").drop("_copies").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: fingerprints in hexadecimal and group ids."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
