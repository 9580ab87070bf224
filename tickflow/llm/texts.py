"""Vectorized splitting and hashing of words and lines in Arrow text columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary,
)

NEWLINE, SPACE = ord("\n"), ord(" ")
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Byte spans ``data[start:stop]`` of UTF-8 texts. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lanes = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(
            (lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_lanes = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_lanes)
        byte_offsets = 8 * concat_ranges(1, n_lanes)
        tail_lanes = (
            lanes[self.starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_lanes + mix64(byte_offsets)), lengths_to_offsets(n_lanes)[:-1]
        )
        return hashes

    def count_inside(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each span where ``mask`` is true. The mask must be false outside the spans."""
        span_ids = np.searchsorted(self.stops, np.flatnonzero(mask), side="right")
        return np.bincount(span_ids, minlength=len(self.starts))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``length`` spans within a text, and the count per text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), n_windows

    def select(self, chosen: np.ndarray) -> "Spans":
        return Spans(
            self.data,
            self.starts[chosen],
            self.stops[chosen],
            lengths_to_offsets(chosen)[self.offsets],
        )

    def strings(self) -> pa.StringArray:
        lengths = self.stops - self.starts
        return to_binary(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        ).view(pa.string())


def to_newline_terminated_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a newline appended to each text, so that words never cross text boundaries."""
    return from_binary(
        pc.binary_join_element_wise(column.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == SPACE) | (data - ord("\t") < 5)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _mask_to_spans(
    data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray
) -> Spans:
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
    return Spans(data, starts, stops, np.searchsorted(starts, text_offsets))


def split_words(column: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, without normalization."""
    data, text_offsets = to_newline_terminated_bytes(column)
    return _mask_to_spans(data, text_offsets, ~is_space(data))


def split_terms(column: pa.Array) -> Spans:
    """Split texts into lowercase alphanumeric terms. The texts must be valid UTF-8."""
    data, text_offsets = to_newline_terminated_bytes(pc.utf8_lower(column))
    is_term_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # Outside ASCII, treat U+0080 to U+00BF and U+2000 to U+303F as punctuation and symbols.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(
        (data[:-1] == 0xE2) | (data[:-1] == 0xE3) & (data[1:] == 0x80)
    )
    is_term_byte[np.add.outer(two_byte_starts, np.arange(2))] = False
    is_term_byte[np.add.outer(three_byte_starts, np.arange(3))] = False
    return _mask_to_spans(data, text_offsets, is_term_byte)


def split_at_breaks(
    data: np.ndarray, text_offsets: np.ndarray, is_break: np.ndarray
) -> Spans:
    """Split ``to_newline_terminated_bytes`` output on the delimiter bytes in ``is_break``, keeping empty spans."""
    stops = np.flatnonzero(is_break)
    return Spans(
        data, np.append(0, stops + 1)[:-1], stops, np.searchsorted(stops, text_offsets)
    )


def split_lines(column: pa.Array) -> Spans:
    data, text_offsets = to_newline_terminated_bytes(column)
    return split_at_breaks(data, text_offsets, data == NEWLINE)


class RollingHash:
    """Polynomial rolling hash that hashes any window of a sequence in constant time from two prefix sums."""

    def __init__(self, symbols: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        self._inverse_powers = np.cumprod(np.full(len(symbols), inverse))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
