import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.arrays import Ragged, portions
from starload.llm.frames import rebatch_by_key
from starload.llm.words import sequence_fingerprints, split_words, window_starts
from tests.llm.corpora import sliding_windows, words_of

TEXTS = st.lists(st.none() | st.text("ab\x00é \n", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_fingerprints_match_iff_word_sequences_match(texts, width):
    words = split_words(
        Ragged.from_binary(pa.array(["skipped", *texts])[1:])
    ).fingerprints()
    hashes = sequence_fingerprints(
        words.values, window_starts(words.offsets, width).values, width
    ).tolist()
    windows = [
        tuple(window)
        for text in texts
        for window in sliding_windows(words_of(text), width)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_chunks_cover_all_rows_and_respect_size_limit(sizes, limit):
    chunks = [
        sizes[start:end] for start, end in portions(np.array(sizes, np.int64), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum([size for size in chunk if size][:-1]) <= limit for chunk in chunks)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
