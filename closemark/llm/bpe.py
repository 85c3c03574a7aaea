"""Byte-level BPE encoding and decoding, using dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is the BPE encoding
of that pair's bytes. Each prefix of a piece (a pre-tokenizer match) therefore has exactly one valid last token: the
one compatible with the last token of the prefix before it. A table of these tokens represents the encodings of all
prefixes. Appending only adds entries, and an edit only changes nearby entries.
"""

import base64
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.texts import map_texts
from closemark.llm.tokenizing import (
    SPLIT_PATTERN,
    TOKENIZING_CHUNK_BYTES,
    encode_texts,
    find_fragment_boundaries,
)


class ByteBPE:
    """A byte-level BPE vocabulary. Ranks start at 0 and serve as token ids; lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs all 256 bytes, and ranks without gaps."
            )
        self.ranks = dict(ranks)
        self.tokens = sorted(ranks, key=ranks.get)

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBPE":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_fragments(self, fragments: pa.BinaryArray) -> pa.ListArray:
        """Encode each fragment, working in sorted order so that consecutive pieces reuse their common prefix."""
        order = pc.sort_indices(fragments)
        table = PrefixTable(self)
        split = regex.compile(SPLIT_PATTERN).findall
        ranks = self.ranks
        ids, offsets = [], [0]
        for fragment in fragments.take(order).to_numpy(zero_copy_only=False):
            for match in split(fragment.decode("utf-8", "surrogateescape")):
                piece = match.encode("utf-8", "surrogateescape")
                ids += (
                    (ranks[piece],) if piece in ranks else table.change_to(piece).ids()
                )
            offsets.append(len(ids))
        return ragged.to_lists(np.array(ids, np.int32), np.array(offsets)).take(
            np.argsort(order)
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = pa.array(self.tokens, pa.binary()).take(
            pc.if_else(in_vocab, ids, None)
        )
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(ragged.to_lists(tokens, offsets), b""),
            None,
        )


class PrefixTable:
    """Stores the last token of every prefix of a piece. ``last[0]`` is a zero-length start sentinel."""

    def __init__(self, bpe: ByteBPE):
        self._ranks = bpe.ranks
        self._lengths = [len(token) for token in bpe.tokens]
        self._longest = max(self._lengths)
        self._may_follow = _TokenPairValidator(bpe)
        self.piece, self.last = b"", [len(bpe.tokens)]

    def ids(self) -> list[int]:
        ids, end = [], len(self.piece)
        while end:
            ids.append(token := self.last[end])
            end -= self._lengths[token]
        return ids[::-1]

    def append(self, suffix: bytes) -> "PrefixTable":
        self.piece += suffix
        self._fill(len(self.piece))
        return self

    def change_to(self, piece: bytes) -> "PrefixTable":
        """Update the table for ``piece``, reusing entries before the first change and after the tables converge."""
        old_piece = self.piece
        old_last = self.last
        window = self._longest
        prefix_length = _common_prefix_length(old_piece, piece)
        self.piece, self.last = piece, old_last[: prefix_length + 1]
        if len(piece) > prefix_length + window:
            suffix_start = len(piece) - _common_prefix_length(
                old_piece[::-1], piece[::-1]
            )
            for end in range(
                max(prefix_length, suffix_start) + window, len(piece), window
            ):
                self._fill(end)
                old_end = end + len(old_piece) - len(piece)
                # An entry only depends on preceding entries within the maximum token length.
                if self.last[-window:] == old_last[old_end + 1 - window : old_end + 1]:
                    self.last += old_last[old_end + 1 :]
                    break
        self._fill(len(piece))
        return self

    def _fill(self, length: int) -> None:
        piece = self.piece
        last = self.last
        get_rank = self._ranks.get
        is_valid_pair = self._may_follow
        for end in range(len(last), length + 1):
            start = end - 1
            while (token := get_rank(piece[start:end])) is None or not is_valid_pair[
                last[start], token
            ]:
                start -= 1
            last.append(token)


class _TokenPairValidator(dict):
    """Memoized check that BPE encodes the concatenated bytes of two tokens as those same two tokens."""

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self._ranks = bpe.ranks
        self._never = len(bpe.tokens)
        self._history = cache(
            lambda token: _merge_history(bpe.tokens[token], bpe.ranks)
        )

    def __missing__(self, pair: tuple[int, int]) -> bool:
        return self.setdefault(pair, self._stay_apart(*pair))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        if left == self._never or not self._history(right):
            return bool(self._history(right))
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_merges), next(
            right_merges
        )
        while not left_rank > self._ranks.get(tail + head, self._never) <= right_rank:
            if left_rank == right_rank == self._never:
                return True
            if left_rank <= right_rank:
                left_rank, _, tail = next(left_merges)
            else:
                right_rank, head, _ = next(right_merges)
        return False


def _merge_history(
    token: bytes, ranks: Mapping[bytes, int]
) -> list[tuple[int, bytes, bytes]]:
    """Return (next merge rank, first part, last part) per merge step, or an empty list if the token is unreachable."""
    parts = [token[i : i + 1] for i in range(len(token))]
    no_merge = len(ranks)
    history = []
    while len(parts) > 1:
        rank, i = min(
            (ranks.get(left + right, no_merge), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == no_merge:
            return []
        history.append((rank, parts[0], parts[-1]))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [*history, (no_merge, token, token)]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def encode(text: Column, bpe: ByteBPE) -> Column:
    """Encode a text of any length into token ids, matching ``tiktoken`` without special tokens.

    A null or empty text yields no ids. As a column expression, this does not affect other columns, encodes duplicate
    rows identically and needs no shuffle. Merges of equal rank are applied leftmost first.
    """
    return map_texts(
        lambda texts: encode_texts(texts, bpe),
        "array<int>",
        text,
        limit=TOKENIZING_CHUNK_BYTES,
    )


def reencode(text: Column, previous_ids: Column, bpe: ByteBPE) -> Column:
    """Incrementally :func:`encode` a text that was edited or appended to since it was encoded as ``previous_ids``.

    Only the span from the first change to the last is encoded, expanded to piece boundaries. The ids on either side
    are reused. If ``previous_ids`` is null or cannot be decoded, the whole text is encoded.
    """

    def reencode_chunk(texts: pa.Array, id_lists: pa.Array) -> pa.Array:
        return reencode_texts(texts, id_lists, bpe)

    return map_texts(
        reencode_chunk,
        "array<int>",
        text,
        previous_ids.cast("array<long>"),
        limit=TOKENIZING_CHUNK_BYTES,
    )


def reencode_texts(
    texts: pa.Array, previous_ids: pa.ListArray, bpe: ByteBPE
) -> pa.ListArray:
    """Apply :func:`reencode` to one chunk, encoding the changed spans of all its texts in a single batch."""
    previous_texts = bpe.decode_lists(previous_ids)
    ids, offsets = ragged.from_lists(
        pc.if_else(previous_texts.is_valid(), previous_ids, None)
    )
    lengths = np.array([len(token) for token in bpe.tokens])
    versions = (
        column.cast(pa.binary()).fill_null(b"").to_pylist()
        for column in (previous_texts, texts)
    )
    heads, changes, tails = [], [], []
    for row_ids, old, new in zip(np.split(ids, offsets[1:-1]), *versions):
        start, end = _find_changed_span(old, new)
        head, tail = np.searchsorted(
            ragged.lengths_to_offsets(lengths[row_ids]),
            [start, end + len(old) - len(new)],
        )
        heads.append(row_ids[:head])
        changes.append(new[start:end])
        tails.append(row_ids[tail:])
    middles = encode_texts(pa.array(changes, pa.binary()), bpe).to_numpy(
        zero_copy_only=False
    )
    return pa.array(
        [np.concatenate(row, dtype=np.int32) for row in zip(heads, middles, tails)],
        pa.list_(pa.int32()),
    )


def _find_changed_span(old: bytes, new: bytes) -> tuple[int, int]:
    """Return the changed byte range of ``new``, expanded to fragment boundaries shared by both versions.

    A boundary depends on the byte before it and the two after, so it is shared if those bytes are unchanged.
    """
    prefix = _common_prefix_length(old, new)
    suffix = _common_prefix_length(old[prefix:][::-1], new[prefix:][::-1])
    bounds = find_fragment_boundaries(
        np.frombuffer(new, np.uint8), np.array([0, len(new)])
    )
    return bounds[bounds + 2 <= prefix].max(initial=0), bounds[
        bounds > len(new) - suffix
    ].min(initial=len(new))


def decode(ids: Column, bpe: ByteBPE) -> Column:
    """Decode ids to bytes, which may not be valid UTF-8. Return null for a null list or any null or unknown id."""

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return bpe.decode_lists(id_lists)

    return F.arrow_udf(decode_lists, "binary")(ids.cast("array<long>"))


def encode_and_decode(text: Column, bpe: ByteBPE) -> Column:
    """Return a struct of ``ids`` (:func:`encode`) and ``decoded`` (:func:`decode`), using a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(texts, bpe)
        return pa.StructArray.from_arrays(
            [ids, bpe.decode_lists(ids)], ["ids", "decoded"]
        )

    return map_texts(
        round_trip, "ids array<int>, decoded binary", text, limit=TOKENIZING_CHUNK_BYTES
    )
