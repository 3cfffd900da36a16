"""Byte-level BPE: texts to token ids and back, for a given vocabulary.

A split pattern cuts a text into pieces, which are encoded one by one.  A piece
is encoded as a tree: first its halves, then the join of their tokens.  Only
tokens near the seam can change in a join, so a window of tokens around it is
encoded anew.  The window grows until the tokens outside it are settled: a
sequence of tokens is the encoding of its bytes exactly if every two neighbours
are the encoding of theirs, and the only new neighbours are those at the two
edges of the window.  Decoding concatenates the bytes of halves likewise.

Each task encodes the texts of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that are merged at once, without a tree.
LEAF_BYTES = 16
#: Pieces that a task remembers, and the longest of them in characters.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 200_000, 40
#: Tokens that are decoded at once.
LEAF_TOKENS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file, which has a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairEncoder(dict):
    """Pieces of text and their token ids, as little-endian 32-bit numbers; encodes a piece at its first use."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import tiktoken

        super().__init__()
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.token = {rank: token for token, rank in ranks.items()}
        self.written = {rank: rank.to_bytes(4, "little") for rank in self.token}
        # Merges the bytes of one piece, whatever the pattern.
        self.merge = tiktoken.Encoding("pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([self.written[x] for x in self.encode_piece(piece.encode())])
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is not taken apart."""
        return [self.ranks[data]] if data in self.ranks else self._tree(data)

    def _tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        # A power of two, so that the halves of a long run of one character fit together.
        half = 1 << (len(data) - 1).bit_length() - 1
        return self._join(self._tree(data[:half]), self._tree(data[half:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings."""
        a = b = 1
        while True:
            before, after = left[:-a], right[b:]
            window = self.merge(b"".join([self.token[x] for x in left[-a:] + right[:b]]))
            first = not before or self._settled(before[-1], window[0])
            last = not after or self._settled(window[-1], after[0])
            if first and last:
                return before + window + after
            a, b = a if first else 2 * a, b if last else 2 * b

    def _settled(self, left: int, right: int) -> bool:
        return self.merge(self.token[left] + self.token[right]) == [left, right]


def decode_tokens(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes of token ids; unknown and null ids have none."""
    if len(ids) <= LEAF_TOKENS:
        return b"".join([tokens.get(x, b"") for x in ids])
    half = len(ids) // 2
    return decode_tokens(ids[:half], tokens) + decode_tokens(ids[half:], tokens)


def encode_text(text: Column, ranks_path: str) -> Column:
    """Token ids of each text, as ``array<int>``; null and empty texts have none.

    Texts are encoded whole and as they are: no special tokens, no change of
    case or white space.  The rank file must be readable on all machines.
    """

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairEncoder(read_ranks(ranks_path))
        for column in columns:
            ids = [encoder.encode(x.as_py() or "") for x in column]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; a null list has none."""

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for column in columns:
            yield pa.array([decode_tokens(x.as_py() or [], tokens) for x in column], pa.binary())

    return decode(ids)
