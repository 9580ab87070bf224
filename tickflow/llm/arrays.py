"""NumPy helpers for vectorised operations on variable-length (ragged) arrays."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. ``starts`` must be sorted in ascending order."""
    max_stops = np.maximum.accumulate(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def mask_outside_spans(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the spans, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 keys and return the sort indices and the sorted keys.

    Sorting each key's high bits with its index packed into the low bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    unused_bits = 64 - int(keys.max(initial=1)).bit_length()
    packed = (keys << unused_bits) >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (2**index_bits - 1)
    sorted_keys = keys[order]
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        full_key_order = np.argsort(sorted_keys, kind="stable")
        return order[full_key_order], sorted_keys[full_key_order]
    return order, sorted_keys


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of uint64 keys and the offsets of each group of equal keys."""
    order, sorted_keys = sort_keys(keys)
    return order, run_offsets(changes(sorted_keys))


class HashSet:
    """A set of sorted, uniformly distributed hashes with a bitmap prefilter that cheaply rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._shift = 64 - min(len(hashes).bit_length() + 4, 24)
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``queries`` and their positions in the set."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each item's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret an Arrow string or binary column as ``dtype`` values and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
