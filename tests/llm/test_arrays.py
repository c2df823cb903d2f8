"""Property-based tests comparing the NumPy helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import (
    factorize,
    shingles,
    tokenize_on_whitespace,
    stable_argsort,
)


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(2**64 - 3, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_and_factorize_handle_full_uint64_range(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
    uniques, codes = factorize(np.array(keys, np.uint64))
    assert uniques.tolist() == sorted(set(keys)) and uniques[codes].tolist() == keys


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAé\0 \n", max_size=40)
        | st.sampled_from(["a" * 17, "a" * 16 + "b", "a" * 8])
    )
)
def test_shingle_hashes_match_iff_tokens_match(texts):
    token_lists = [text.encode().lower().split() for text in texts]
    expected_shingles = [
        tuple(tokens[start : start + 3])
        for tokens in token_lists
        if tokens
        for start in range(max(len(tokens) - 2, 1))
    ]
    hashes = shingles(
        tokenize_on_whitespace(pa.array(texts, pa.string())).hashes(), 3
    ).values.tolist()
    assert (
        len(set(zip(expected_shingles, hashes, strict=True)))
        == len(set(expected_shingles))
        == len(set(hashes))
    )
