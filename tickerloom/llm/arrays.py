"""NumPy and Arrow helpers for ragged data inside a task."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto random-looking ones."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def chain(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend hashes of sequences by one hashed item each. The order of the items matters."""
    return mix64(prefixes * _GOLDEN_GAMMA + items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    shifts = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    shifts += np.arange(len(shifts))
    return shifts


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal rows begins."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def list_column(values, lengths) -> pa.ListArray:
    """A column of lists that hold consecutive runs of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def single_list(values) -> pa.ListArray:
    """A column of one row that holds all `values`."""
    return list_column(values, [len(values)])


def cell(rows: pa.RecordBatch | pa.Table, name: str, row: int = 0) -> np.ndarray:
    """The list of non-null numbers in one row of a column."""
    return rows[name][row].values.to_numpy()
