"""Text measures used by quality rules. Each measure declares its dependencies through its parameter names."""

import inspect
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from closemark.llm import ragged
from closemark.llm.texts import Words

SYMBOLS = b"#*$%&|<>"


def words(text: pa.Array) -> pa.ListArray:
    word_spans = Words.of(text)
    return ragged.to_lists(word_spans.spellings(), word_spans.offsets)


def n_words(words: pa.ListArray) -> np.ndarray:
    return words.value_lengths().to_numpy().astype(np.int64)


def word_chars(words: pa.ListArray, n_words: np.ndarray) -> np.ndarray:
    """Count the Unicode code points in each text's words."""
    return ragged.segment_sums(
        pc.utf8_length(words.flatten().view(pa.string())).to_numpy(),
        ragged.lengths_to_offsets(n_words),
    )


def n_letter_words(words: pa.ListArray, n_words: np.ndarray) -> np.ndarray:
    """Count the words that contain at least one letter in any script."""
    encoded = words.flatten().view(pa.string()).dictionary_encode()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").take(
        encoded.indices
    )
    return ragged.segment_sums(
        has_letter.to_numpy(zero_copy_only=False), ragged.lengths_to_offsets(n_words)
    )


def n_symbols(text: pa.Array) -> np.ndarray:
    return _count_bytes(text, SYMBOLS)


def n_capitals(text: pa.Array) -> np.ndarray:
    """Count the ASCII uppercase letters (A-Z)."""
    return _count_bytes(text, bytes(range(ord("A"), ord("Z") + 1)))


def filled_lines(text: pa.Array) -> pa.ListArray:
    """Split each text on LF and return its non-blank lines."""
    lines = pc.split_pattern(text.cast(pa.binary()).fill_null(b""), b"\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    offsets = ragged.lengths_to_offsets(is_non_blank.to_numpy(zero_copy_only=False))[
        lines.offsets.to_numpy()
    ]
    return ragged.to_lists(lines.flatten().filter(is_non_blank), offsets)


def n_lines(filled_lines: pa.ListArray) -> np.ndarray:
    return filled_lines.value_lengths().to_numpy().astype(np.int64)


def n_dup_lines(filled_lines: pa.ListArray, n_lines: np.ndarray) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    codes = filled_lines.flatten().dictionary_encode().indices.to_numpy()
    is_duplicate = (
        pd.Series(_pair_codes(ragged.parent_indices(n_lines), codes))
        .duplicated()
        .to_numpy()
    )
    return ragged.segment_sums(is_duplicate, ragged.lengths_to_offsets(n_lines))


def n_repeat_words(words: pa.ListArray, n_words: np.ndarray) -> np.ndarray:
    """Count the words covered by trigrams that repeat within a text, including the first occurrence."""
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    doc_indices = ragged.parent_indices(n_words)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = _pair_codes(
        _pair_codes(doc_indices[starts], codes[starts]),
        _pair_codes(codes[starts + 1], codes[starts + 2]),
    )
    covered = np.zeros(len(codes), bool)
    covered[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return ragged.segment_sums(covered, ragged.lengths_to_offsets(n_words))


MEASURES: dict[str, Callable] = {
    measure.__name__: measure
    for measure in (
        *(words, n_words, word_chars, n_letter_words, n_repeat_words),
        *(n_symbols, n_capitals, filled_lines, n_lines, n_dup_lines),
    )
}


def get_required_measures(func: Callable) -> set[str]:
    """Return the measures that ``func`` depends on, directly or transitively."""
    direct_deps = set(inspect.signature(func).parameters) - {"text"}
    return direct_deps.union(
        *(get_required_measures(MEASURES[name]) for name in direct_deps)
    )


class Measured(dict):
    """A batch of texts, stored under the key ``text``, with lazily computed and cached measures."""

    def __missing__(self, name: str) -> np.ndarray | pa.Array:
        return self.setdefault(name, self.apply(MEASURES[name]))

    def apply(self, func: Callable) -> np.ndarray | pa.Array:
        return func(*(self[name] for name in inspect.signature(func).parameters))

    def only(self, row_indices: np.ndarray) -> "Measured":
        return Measured(
            {name: values.take(row_indices) for name, values in self.items()}
        )


def _count_bytes(text: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = ragged.from_binary(text)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize pairs of 32-bit codes into dense integer ids, one per distinct pair."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]
