import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closemark.llm.parcels import Route
from closemark.llm.texts import Words, chunks, window_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 300, 2**40]), LONGS, st.integers(-3, 300))
    )
)
def test_pack_unpack_round_trip_preserves_records_and_buckets(records):
    route = Route("test", 2)
    packed = pa.Table.from_batches(
        [route.pack(*np.array(records, np.int64).reshape(-1, 3).T)]
    )
    unpacked = [
        (bucket, *fields)
        for i, bucket in enumerate(packed["bucket"].to_pylist())
        for fields in route.unpack(packed.slice(i, 1)).T.tolist()
    ]
    assert sorted(unpacked) == sorted(records)


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_chunks_cover_every_row_once_and_exceed_limit_by_at_most_one_row(sizes, limit):
    parts = [sizes[row_slice] for row_slice in chunks(np.array(sizes, np.int64), limit)]
    assert sum(parts, []) == sizes
    assert all(part and sum(part[:-1]) <= limit for part in parts)


@settings(deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(" \t\n\x1cab東")))
def test_words_do_not_span_text_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spellings().to_pylist() == [
        word.encode() for text in texts for word in split_words(text)
    ]


def test_window_hashes_match_iff_words_match():
    words = np.random.default_rng(0).choice(["a", "b"], 5_000).tolist()
    starts = np.arange(len(words) - 11)
    hashes, buckets = window_hashes(
        Words.of(pa.array([" ".join(words)])), starts, starts + 12, 7
    )
    windows = [tuple(words[start : start + 12]) for start in starts]
    assert (
        len(set(zip(windows, hashes, buckets))) == len(set(windows)) == len(set(hashes))
    )
    assert set(buckets) == set(range(7))
