"""Pre-tokenize texts into words for byte-level BPE, and cache the encoding of each distinct word."""

import os
from collections.abc import Callable, Sized
from itertools import count, repeat

import numpy as np
import pyarrow as pa

from tickflow.llm.arrays import (
    changes,
    from_binary,
    from_lists,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from tickflow.llm.texts import SPACE, sliding_uint64, is_continuation

# The pre-tokenization regex used by the byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# One example from each of the pattern's character classes, except whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE = len(_CLASS_EXAMPLES)

EncodeWords = Callable[[pa.BinaryArray], tuple[np.ndarray, np.ndarray]]


def get_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    ids, offsets = from_lists(token_ids)
    return to_binary(ids.astype("<u4"), offsets)


class WordSplitter:
    """Finds the matches of ``SPLIT_PATTERN`` with vectorised operations, many times faster than a regex engine.

    ``split`` applies the pattern with a reference regex engine. It is used to classify each distinct character once,
    so that letters, numbers and whitespace match that engine's definitions exactly.
    """

    def __init__(self, split: Callable[[str], Sized]):
        self._split, self._known = split, {}
        self._ascii_classes = bytes(
            self._class_of(byte) for byte in range(128)
        ) + bytes(128)

    def _class_of(self, utf8: int) -> int:
        if utf8 not in self._known:
            character = utf8.to_bytes(4, "little").decode(errors="replace")[0]
            class_matches = [
                len(self._split(example + character)) == 1
                for example in _CLASS_EXAMPLES
            ]
            self._known[utf8] = (
                class_matches.index(True) if any(class_matches) else _WHITE_SPACE
            )
        return self._known[utf8]

    def _classes(self, data: np.ndarray, windows: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_positions] >= 0xE0).astype(np.int64)
            + (data[lead_positions] >= 0xF0)
        )
        characters = pa.array(
            windows[lead_positions].view(np.int64) & (1 << 8 * widths) - 1
        ).dictionary_encode()
        class_lookup = np.array(
            [self._class_of(utf8) for utf8 in characters.dictionary.to_pylist()],
            np.uint8,
        )
        classes[concat_ranges(lead_positions, widths)] = np.repeat(
            class_lookup[characters.indices.to_numpy()], widths
        )
        return classes

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets in a buffer of concatenated texts, which must be valid UTF-8."""
        windows = sliding_uint64(data)
        classes = self._classes(data, windows)
        is_word_start = np.append(changes(classes), False)
        is_word_start[text_offsets] = False

        # Split off the last whitespace character before a word. A space prefixes the word; any other is its own word.
        last_whitespace = np.flatnonzero(is_word_start[1:] & (classes == _WHITE_SPACE))
        is_space = data[last_whitespace] == SPACE
        (
            is_word_start[last_whitespace[is_space] + 1],
            is_word_start[last_whitespace[is_space]],
        ) = (False, True)
        other_whitespace = last_whitespace[~is_space]
        while np.any(is_mid_char := is_continuation(data[other_whitespace])):
            other_whitespace -= is_mid_char
        is_word_start[other_whitespace], is_word_start[text_offsets] = True, True

        quotes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
        n_left = (
            text_offsets[np.searchsorted(text_offsets, quotes, side="right")] - quotes
        )
        for contraction in _CONTRACTIONS:
            size = len(contraction)
            matches = quotes[
                (windows[quotes] % 256**size == int.from_bytes(contraction, "little"))
                & (n_left >= size)
            ]
            is_word_start[matches + 1], is_word_start[matches + size] = False, True
        return run_offsets(is_word_start[:-1])


class TextEncoder:
    """Encodes texts word by word, caching the tokens of up to roughly ``capacity`` words.

    ``encode_words`` takes distinct words and returns their tokens with each word's offsets.
    """

    def __init__(
        self, splitter: WordSplitter, encode_words: EncodeWords, capacity: int = 600_000
    ):
        self._splitter = splitter
        self._encode_words = encode_words
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._tokens, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.BinaryArray) -> np.ndarray:
        if len(self._entries) > self._capacity:
            self._forget()
        keys = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entries.get, keys, repeat(-1)), np.int64, len(keys)
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            tokens, offsets = self._encode_words(words.take(cache_misses))
            cache_indices[cache_misses] = len(self._entries) + np.arange(
                len(cache_misses)
            )
            self._entries.update(zip(keys[cache_misses], count(len(self._entries))))
            self._offsets = np.append(self._offsets, len(self._tokens) + offsets[1:])
            self._tokens = np.append(self._tokens, tokens.astype(np.int32))
        return cache_indices

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = from_binary(column)
        word_offsets = self._splitter.word_offsets(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        word_tokens = (
            to_lists(self._tokens, self._offsets)
            .take(cache_indices)
            .take(words.indices)
        )
        return to_lists(
            word_tokens.values,
            word_tokens.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )
