"""Byte-level BPE as a tree reduction.

The encodings of two neighbouring byte strings combine into the encoding of both, so a
long match is encoded by halves. At a seam only a window of tokens can change: it is
encoded again and doubled until its outermost tokens come out as they were. A token row
is the encoding of its bytes exactly if each pair of neighbours is, and then every pair
has been seen inside a finished encoding. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import struct
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from walletflow.llm.corpus import read_table
from walletflow.llm.tokens import SPLIT_PATTERN, Chunks, TextEncoder, read_ranks, tokenizer_file

LEAF_CHARS = 4
CACHED_MATCHES = 100_000
NO_RANK = 1 << 32
DECODED_AT_ONCE = 1 << 16


class BytePairs:
    """Encoding and decoding with one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # Leaves are merged as a whole, whatever characters they hold.
        self.leaf = tiktoken.Encoding("leaf", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                      special_tokens={}).encode_ordinary

    def merge(self, data: bytes) -> list[int]:
        """Ids of the bytes around a seam, which may start or end inside a character.

        The neighbours of lowest rank merge first, from the left, everywhere they occur. What they
        merge into has a higher rank, so no other pair can come before the rest of them. The library merges
        whole characters only.
        """
        try:
            return self.leaf(data.decode())
        except UnicodeDecodeError:
            pass
        rank_of, parts = self.ranks.get, [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [rank_of(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == NO_RANK:
                break
            merged, i = [], 0
            while i < len(parts):
                step = 2 if i < len(joined) and joined[i] == best else 1
                merged.append(b"".join(parts[i:i + step]))
                i += step
            parts = merged
        return [self.ranks[part] for part in parts]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two encoded neighbours together."""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            window = self.merge(b"".join(map(self.bytes_of.__getitem__, a + b)))
            fixed_left = len(left) <= width or window[0] == a[0]
            fixed_right = len(right) <= width or window[-1] == b[-1]
            if fixed_left and fixed_right:
                return left[:-width] + window + right[width:]
            width *= 2

    def encode(self, match: str) -> list[int]:
        """Ids of one match of the split pattern, of any length."""
        if len(match) <= LEAF_CHARS:
            return self.leaf(match)
        half = len(match) // 2
        return self.join(self.encode(match[:half]), self.encode(match[half:]))

    def encode_packed(self, match: str) -> bytes:
        ids = self.encode(match)
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of an array of ids."""
        if len(ids) <= DECODED_AT_ONCE:
            return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@cache
def _pairs(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


@cache
def _encoder(path: str) -> TextEncoder:
    by_match = Chunks(_pairs(path).encode_packed, CACHED_MATCHES)
    matches = regex.compile(SPLIT_PATTERN).findall
    return TextEncoder(lambda text: b"".join(map(by_match.__getitem__, matches(text))))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit numbers; NULL counts as empty."""
    @pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(_encoder(ranks_path))
    return encoded(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for; NULL counts as empty."""
    @pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(lambda p: _pairs(ranks_path).decode(np.frombuffer(p or b"", dtype="<u4")))
    return decoded(ids)


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, replacing a column of that name.

    Each row is handled alone, so repeated rows and other columns need no care.
    """
    return docs.withColumn("token_ids", encode(F.col(text), ranks_path))


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = tokenize(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return encoded.withColumn("decoded", decode(F.col("token_ids"), ranks)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
