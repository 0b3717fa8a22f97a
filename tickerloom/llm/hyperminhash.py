"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash as a 16-bit
register: 6 bits for the leading-zero count and 10 bits for the mantissa that follows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    chain,
    lengths_to_run_ids,
    run_starts,
    mix64,
)
from tickerloom.llm.words import WHITESPACE_TOKENIZER

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS

# Number of hash bits compared within a bucket; a double represents them exactly.
_VALUE_BITS = 52
_EMPTY_SENTINEL = 2.0

# Maximum probability that a pair at the similarity threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct shingle `hashes`, concatenated, with per-text counts in `sizes`."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of shingles of `width` lowercased words.

        A shorter text produces a single shingle, and an empty text produces none.
        """
        words = WHITESPACE_TOKENIZER.split(texts)
        tokens, text_ids = words.hashes(), words.owners()
        positions = np.arange(len(tokens)) - lengths_to_offsets(words.lengths)[text_ids]
        shingles = np.zeros(len(tokens), np.uint64)
        for _ in range(width):
            shingles = chain(np.roll(shingles, 1) * (positions > 0), tokens)
        is_complete = positions >= np.minimum(words.lengths, width)[text_ids] - 1
        shingles = shingles[is_complete]
        text_ids = text_ids[is_complete]
        for text_shingles in np.split(shingles, run_starts(text_ids)[1:]):
            text_shingles.sort()
        unique_indices = run_starts(text_ids, shingles)
        return cls(
            shingles[unique_indices],
            np.bincount(text_ids[unique_indices], minlength=len(texts)),
        )

    def as_bytes(self) -> list[bytes]:
        """Serialize each set as little-endian 64-bit integers."""
        sets = np.split(
            self.hashes.astype("<u8", copy=False), lengths_to_offsets(self.sizes)[1:-1]
        )
        return [hashes.tobytes() for hashes in sets]

    def registers(self) -> np.ndarray:
        """Compute one row of registers per set, with 0 for empty buckets."""
        buckets = (self.hashes & np.uint64(N_BUCKETS - 1)).astype(np.intp)
        values = ((self.hashes >> np.uint64(64 - _VALUE_BITS)) + 0.5) / 2.0**_VALUE_BITS
        min_values = np.full(len(self.sizes) * N_BUCKETS, _EMPTY_SENTINEL)
        np.minimum.at(
            min_values, lengths_to_run_ids(self.sizes) * N_BUCKETS + buckets, values
        )
        fraction, exponent = np.frexp(min_values)
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
        registers = np.where(
            min_values == _EMPTY_SENTINEL, 0, (1 - exponent) << MANTISSA_BITS | mantissa
        )
        return registers.astype(np.uint16).reshape(-1, N_BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets the target false-negative rate at `threshold`."""
    widths = np.arange(1, N_BUCKETS + 1)
    meets_target = (1 - threshold**widths) ** (
        N_BUCKETS // widths
    ) <= _FALSE_NEGATIVE_RATE
    return int(widths[meets_target].max(initial=1))


def bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of `width` registers, seeded by the band index.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    random probe order, which is shared by all sets. Otherwise short texts would collide on their
    empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1)[:, None])
    probe_orders = np.argsort(
        mix64(np.arange(N_BUCKETS**2)).reshape(N_BUCKETS, N_BUCKETS)
    )
    for probe_buckets in probe_orders.T:
        densified[rows, buckets] = probed_values = registers[
            rows, probe_buckets[buckets]
        ]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
        if not len(rows):
            break
    n_bands = N_BUCKETS // width
    hashes = mix64(np.arange(n_bands))
    for offset in range(width):
        hashes = chain(hashes, densified[:, offset : n_bands * width : width])
    return hashes.view(np.int64)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    boundaries = 2.0 ** -np.arange(_VALUE_BITS + 1) / N_BUCKETS
    return np.diff(np.exp(np.multiply.outer(sizes, np.log1p(-boundaries))))


def estimate_jaccard(
    sketch: np.ndarray,
    candidates: np.ndarray,
    sketch_probs: np.ndarray,
    candidate_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sketch's estimated Jaccard similarity to each candidate, and the bucket counts used.

    Registers of unrelated shingles can collide. The expected collision count, computed from the
    sets' `leading_zero_probabilities`, is subtracted from the match count.
    """
    n_used = np.count_nonzero(sketch | candidates, axis=1)
    n_equal = np.count_nonzero(sketch == candidates, axis=1) - (N_BUCKETS - n_used)
    n_collisions = candidate_probs @ sketch_probs * N_BUCKETS / 2**MANTISSA_BITS
    return (n_equal - n_collisions) / (n_used - n_collisions), n_used
