"""Batch tokenization that encodes each distinct word in a chunk only once."""

import json
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from closemark.llm import ragged

# Pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks have a higher share of duplicate words. Encoding takes about 8x the chunk size in memory.
TOKENIZING_CHUNK_BYTES = 16 * 1024 * 1024

# This string cannot occur within a fragment, because there is always a fragment boundary before its space.
_SEPARATOR = "~ ^"
_LONG_FRAGMENT_BYTES = 4_096


class Tokenizer(Protocol):
    def encode_fragments(self, fragments: pa.BinaryArray) -> pa.ListArray:
        """Return the 32-bit token ids of each text fragment."""


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / file_name


def encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Return the token ids of each full text. A null text produces an empty list."""
    fragments, offsets = _split_into_fragments(texts)
    encoded = tokenizer.encode_fragments(fragments.dictionary).take(fragments.indices)
    return ragged.to_lists(encoded.values, encoded.offsets.to_numpy()[offsets])


def count_token_ids(texts: pa.Array, encoders: Iterable[Tokenizer]) -> np.ndarray:
    """Count the tokens that :func:`encode_texts` would produce, with a row per text and a column per tokenizer."""
    fragments, offsets = _split_into_fragments(texts)
    lengths = (
        tokenizer.encode_fragments(fragments.dictionary).value_lengths()
        for tokenizer in encoders
    )
    return np.column_stack(
        [
            ragged.segment_sums(counts.take(fragments.indices).to_numpy(), offsets)
            for counts in lengths
        ]
    )


def find_fragment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which ``SPLIT_PATTERN`` always starts a match, regardless of the wider context.

    Boundaries fall before a space or LF that follows a visible ASCII character, before a comma or period that follows
    an ASCII letter, and before a space followed by an ASCII letter. Fragments can therefore be encoded independently.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((after == ord(" ")) | (after == ord("\n")))
        & (before > ord(" "))
        & (before <= ord("~"))
    )
    is_boundary[1:-1] |= ((after == ord(",")) | (after == ord("."))) & is_letter[:-1]
    is_boundary[:-2] |= (before == ord(" ")) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class RankTokenizer:
    """BPE tokenizer backed by ``tiktoken``, which is fast but can stall on very long fragments.

    Long fragments, and fragments containing any of the ``reserved_tokens``, are routed to ``fallback_encoder``.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        fallback_encoder: Callable[[pa.BinaryArray], pa.ListArray],
        reserved_tokens: Sequence[str] = (),
    ):
        self.ranks = ranks
        self.encode_unusual = fallback_encoder
        self.reserved = reserved_tokens

    def encode_fragments(self, fragments: pa.BinaryArray) -> pa.ListArray:
        needs_fallback = pc.greater(pc.binary_length(fragments), _LONG_FRAGMENT_BYTES)
        for token in self.reserved:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(fragments, token)
            )
        if not needs_fallback.true_count:
            return self._by_ranks(fragments)
        parts = self._by_ranks(
            fragments.filter(pc.invert(needs_fallback))
        ), self.encode_unusual(fragments.filter(needs_fallback))
        return pa.concat_arrays(parts).take(
            np.argsort(pc.sort_indices(needs_fallback), kind="stable")
        )

    def _by_ranks(self, fragments: pa.BinaryArray) -> pa.ListArray:
        separator_id = max(self.ranks.values()) + 1
        encoding = tiktoken.Encoding(
            "fragments",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_SEPARATOR: separator_id},
        )
        joined = _SEPARATOR.encode().join(
            [*fragments.to_numpy(zero_copy_only=False), b""]
        )
        ids = encoding.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        ).view(np.int32)
        ends = np.flatnonzero(ids == separator_id)
        return ragged.to_lists(
            ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))
        )


class JsonTokenizer(RankTokenizer):
    """Byte-level BPE loaded from a ``tokenizers`` JSON file. Matches that library's ids and adds no special tokens."""

    def __init__(self, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE whose ids follow the order of its merges."
            )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        unicode_to_byte = _byte_alphabet()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        super().__init__(
            ranks, partial(_encode_with_tokenizers, definition), added_tokens
        )


def _encode_with_tokenizers(definition: str, fragments: pa.BinaryArray) -> pa.ListArray:
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    texts = [fragment.decode(errors="replace") for fragment in fragments.to_pylist()]
    return pa.array(
        [hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
        pa.list_(pa.int32()),
    )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded fragments of all texts and the offsets at which each text's fragments begin."""
    data, text_offsets = ragged.from_binary(texts)
    boundaries = find_fragment_boundaries(data, text_offsets)
    return ragged.to_binary(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and merged_ids == sorted(merged_ids)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points of a byte-level BPE vocabulary back to byte values.

    Visible bytes are stored as their Latin-1 characters. The rest are assigned code points in order from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
