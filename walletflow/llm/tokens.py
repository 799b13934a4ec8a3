"""Token ids of whole texts, packed as little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable
from functools import cache

import tiktoken

# How texts are cut before byte pairs are merged; merges never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 64
# A blank inside a match: whitespace before it, and whitespace or the end of the text after it.
_INNER_BLANK = re.compile(r" (?!\S)(?<=\s )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Chunks(dict):
    """What ``encode`` makes of each chunk of text, computed when first met.

    When full, the chunks become the older half and only those met again are taken over.
    """

    def __init__(self, encode: Callable, most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, chunk: str):
        found = self.older.get(chunk)
        if found is None:
            found = self.encode(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[chunk] = found
        return found


class TextEncoder:
    """Packed ids of whole texts, made from the encodings of short chunks.

    Most matches of the split pattern hold a blank at their start only, so a text falls apart
    before its blanks and each chunk's ids are looked up. Only in runs of whitespace of any kind
    can a match hold a blank further on; texts with such runs are encoded in one piece.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._after_blank = Chunks(lambda chunk: encode(" " + chunk), CACHED_CHUNKS)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _INNER_BLANK.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._after_blank.__getitem__, rest))


@cache
def library_encoder(ranks_path: str) -> Callable[[str | None], bytes]:
    """An encoder of whole texts that leaves the merging to the tokenizer library and remembers nothing."""
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path),
                               special_tokens={}).encode_ordinary

    def packed(text: str | None) -> bytes:
        ids = encode(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)
    return packed
