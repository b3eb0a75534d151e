"""Property-based tests comparing the array helpers with pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words
from vigilist.llm.arrays import pack_by_address, slices_by_size
from vigilist.llm.words import Words, rolling_hashes, window_starts

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.none() | st.text("ab \n\t\x0b\x1c é😀", max_size=30), max_size=6)


@deterministic_settings
@given(texts)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for text in texts for word in words(text)
    ]


@deterministic_settings
@given(texts, st.integers(1, 3))
def test_rolling_hashes_match_iff_windows_are_equal(texts, size):
    tokenized = Words.of(pa.array(texts, pa.string()))
    hashes = rolling_hashes(
        tokenized.hashes(), window_starts(tokenized.counts, size)[0], size
    ).tolist()
    windows = [
        window
        for text in texts
        for window in zip(*(words(text)[offset:] for offset in range(size)))
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in slices_by_size(np.array(sizes, np.int64), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 20 for batch in batches)


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 256, 2**40])))
def test_pack_by_address_preserves_record_order(addresses):
    packed = pack_by_address(
        np.array(addresses, np.int64), record=np.arange(len(addresses))
    ).to_pylist()
    expected = {
        address: [i for i, other in enumerate(addresses) if other == address]
        for address in addresses
    }
    assert {row["address"]: row["record"] for row in packed} == expected
