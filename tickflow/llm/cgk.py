"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016), a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and that symbol decides whether the pointer advances. After an
edit, two walks diverge until they resynchronize, so a small edit distance gives a small Hamming distance. A signature
samples a few steps of one walk (Zhang and Zhang, "EmbedJoin", 2017). Symbols are 64-bit hashes; zero is padding.
"""

from dataclasses import dataclass

import numpy as np

# Windows starting up to this many symbols after a copy's start are also checked for collisions with the original.
NEIGHBOURS = 2
_SAMPLED_STEPS = 3
_WALKS_PER_TRY = 16
_MAX_WALKS = 1024
_TRIALS = 1000


@dataclass(frozen=True)
class Walks:
    """Independent random walks over fixed-length windows. Both arrays have shape ``(n_steps, n_walks)``."""

    coins: np.ndarray
    sample_weights: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> "Walks":
        n_steps = 2 * length
        coins, weights = rng.integers(
            2**64, size=(2, n_steps, n_walks), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            coins, weights * (rng.random(coins.shape).argsort(axis=0) < _SAMPLED_STEPS)
        )

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Hash the symbols emitted at the sampled steps, for each walk and each row of ``windows``."""
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(0, len(symbols), windows.shape[1] + 1), (self.coins.shape[1], 1)
        )
        signatures = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.sample_weights):
            emitted = symbols[positions]
            sampled = np.flatnonzero(weights)
            signatures[sampled] += (emitted[sampled] + 1) * weights[sampled, None]
            emitted *= coins[:, None]
            positions += emitted.view(np.int64) < 0
        return signatures


def _apply_random_edits(
    originals: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random substitutions, insertions or deletions to each row, right-padded with random symbols."""
    n_rows, length = originals.shape
    copies = np.hstack(
        [
            originals,
            rng.integers(2**64, size=(n_rows, n_edits + NEIGHBOURS), dtype=np.uint64),
        ]
    )
    rows = np.arange(n_rows)
    columns = np.arange(copies.shape[1])
    edit_positions = np.sort(
        rng.random(originals.shape).argsort(axis=1)[:, :n_edits], axis=1
    )
    for position in edit_positions.T[::-1]:
        shift = rng.integers(-1, 2, n_rows)
        source_columns = np.clip(
            columns + shift[:, None] * (columns >= position[:, None]), 0, columns[-1]
        )
        copies = np.take_along_axis(copies, source_columns, axis=1)
        new_symbols = rng.integers(2**64, size=n_rows, dtype=np.uint64)
        copies[rows, position] = np.where(
            shift == 1, copies[rows, position], new_symbols
        )
    return copies


def calibrate_walks(length: int, n_edits: int, recall: float) -> Walks:
    """Generate enough walks to reach the target ``recall`` on simulated copies with ``n_edits`` edits.

    Recall is measured empirically because the embedding's worst-case bounds greatly overestimate the walks needed.
    """
    rng = np.random.default_rng([length, n_edits])
    originals = rng.integers(2**64, size=(_TRIALS, length), dtype=np.uint64)
    copies = _apply_random_edits(originals, n_edits, rng)
    batches: list[Walks] = []
    while not batches or len(originals) > (1 - recall) * _TRIALS:
        if len(batches) * _WALKS_PER_TRY >= _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {length}"
            )
        batches.append(walks := Walks.draw(length, _WALKS_PER_TRY, rng))
        windows = np.vstack(
            [
                originals,
                *(
                    copies[:, offset : offset + length]
                    for offset in range(NEIGHBOURS + 1)
                ),
            ]
        )
        signatures = walks.signatures(windows).reshape(
            _WALKS_PER_TRY, -1, len(originals)
        )
        missed = ~np.any(signatures[:, 1:] == signatures[:, :1], axis=(0, 1))
        originals, copies = originals[missed], copies[missed]
    return Walks(
        np.hstack([walks.coins for walks in batches]),
        np.hstack([walks.sample_weights for walks in batches]),
    )


def find_best_alignment(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit distance, start, stop)`` for the first substring of ``text`` that best matches ``pattern``.

    Runs Sellers' dynamic programming algorithm row by row. Each cell is packed as ``distance * edit_cost + start``.
    """
    edit_cost = len(text) + 1
    cells = np.arange(edit_cost)
    insertion_costs = cells * edit_cost
    for symbol in pattern:
        next_row = cells + edit_cost
        np.minimum(
            next_row[1:], cells[:-1] + edit_cost * (text != symbol), out=next_row[1:]
        )
        cells = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    stop = int(cells.argmin())
    return *divmod(int(cells[stop]), edit_cost), stop
