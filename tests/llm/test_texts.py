"""Test the array kernels used by the operators against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm import brute_force
from tickflow.llm import arrays, bwt, cgk, texts
from tickflow.llm.pretokens import SPLIT_PATTERN, WordSplitter

hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
EDGE_CASE_CHARS = "as'tlrevmd1! \n\t\x1c\x85  é語٣́\U0001f600\x00"
columns = st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=30), max_size=6)


def make_sliced_array(values):
    return pa.array(["cut off", *values], pa.string())[1:]


@hypothesis_settings
@given(columns)
def test_split_words_matches_reference_without_hash_collisions(values):
    words = texts.split_words(make_sliced_array(values))
    expected = list(map(brute_force.words_of, values))
    assert arrays.to_lists(words.strings(), words.offsets).to_pylist() == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_split_terms_ignores_case_and_punctuation():
    terms = texts.split_terms(pa.array(["«Ça va?»—it’s 4U!", None, "語。語"]))
    actual = arrays.to_lists(terms.strings(), terms.offsets)
    assert actual.to_pylist() == [["ça", "va", "it", "s", "4u"], [], ["語", "語"]]


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(2**64 - 4, 2**64 - 1), max_size=40))
def test_sort_is_stable_for_keys_differing_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    assert (
        arrays.sort_keys(keys)[0].tolist() == np.argsort(keys, kind="stable").tolist()
    )


def by_library(text):
    return [
        text[start:stop]
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


@pytest.mark.parametrize(
    "split",
    [regex.compile(SPLIT_PATTERN).findall, by_library],
    ids=["regex", "tokenizers"],
)
@hypothesis_settings
@given(
    values=columns
    | st.lists(st.text("'srel \n", max_size=12), max_size=4)
    | st.lists(st.text(), max_size=2)
)
def test_word_splitter_matches_reference_split(split, values):
    data, offsets = arrays.from_binary(make_sliced_array(values))
    actual = arrays.to_binary(data, WordSplitter(split).word_offsets(data, offsets))
    assert actual.to_pylist() == [
        word.encode() for text in values for word in split(text or "")
    ]


@hypothesis_settings
@given(
    st.text("ab\x00", min_size=1, max_size=60), st.integers(1, 3), st.integers(1, 25)
)
def test_interval_expansion_finds_all_lcp_boundaries(text, repeats, min_length):
    raw = text.encode() * repeats
    data = np.frombuffer(raw, np.uint8)
    cycle = raw * (min_length + 1)
    order = bwt.suffix_array(data, min_length)
    prefixes = [cycle[start : start + min_length] for start in order]
    assert sorted(order) == list(range(len(raw))) and prefixes == sorted(prefixes)
    expected = [
        prefix != previous for previous, prefix in zip([None, *prefixes], prefixes)
    ]
    assert bwt.find_lcp_boundaries(data[order - 1], min_length).tolist() == expected


@hypothesis_settings
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=20))
def test_best_alignment_minimizes_edit_distance(pattern, text):
    edits, start, stop = cgk.find_best_alignment(
        *(np.frombuffer(value.encode(), np.uint8) for value in (pattern, text))
    )
    assert (
        edits
        == brute_force.min_edit_distance(pattern, text)
        == brute_force.min_edit_distance(pattern, text[start:stop])
    )
    if edits == 0:
        assert (start, stop) == re.search(pattern, text).span()
