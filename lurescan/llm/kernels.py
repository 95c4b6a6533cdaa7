"""NumPy kernels that tasks run on one bounded-size batch: sorting, grouping, rolling hashes and interval merging."""

import numpy as np

# Odd multipliers with well-distributed bits, used as bases for polynomial hashes modulo 2**64.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_lexsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers by the first column, then the second, etc.

    NumPy's sort is several times faster than its argsort, so each radix pass sorts packed integers with the row index
    in the low bits and as many key bits as fit above it.
    """
    num_rows = len(columns[0])
    row_indices = np.arange(num_rows)
    if num_rows < 2:
        return row_indices
    index_bits = (num_rows - 1).bit_length()
    digit_bits = 63 - index_bits
    digits = [np.zeros(num_rows, np.int64)]
    used_bits = 0
    for column in reversed(columns):
        remaining = np.subtract(column, column.min(), dtype=np.int64)
        remaining_bits = int(remaining.max()).bit_length()
        while used_bits + remaining_bits > digit_bits:
            free_bits = digit_bits - used_bits
            digits[-1] |= (remaining & ((1 << free_bits) - 1)) << used_bits
            digits.append(np.zeros(num_rows, np.int64))
            remaining >>= free_bits
            remaining_bits = remaining_bits - free_bits
            used_bits = 0
        remaining <<= used_bits
        digits[-1] |= remaining
        used_bits += remaining_bits
    sort_indices = None
    for digit in digits:
        packed = digit if sort_indices is None else digit[sort_indices]
        packed <<= index_bits
        packed |= row_indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        sort_indices = packed if sort_indices is None else sort_indices[packed]
    return sort_indices


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint64 hashes, presorting on the high bits, which almost always decide the order."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_indices = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return sort_indices[np.argsort(hashes[sort_indices], kind="stable")]


def dense_ranks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each row and the index of the first row with each rank."""
    sort_indices = stable_lexsort(*columns)
    is_group_start = change_mask(*(column[sort_indices] for column in columns))
    ranks = np.empty(len(sort_indices), np.int64)
    ranks[sort_indices] = np.cumsum(is_group_start) - 1
    return ranks, sort_indices[is_group_start]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(SECOND_BASE)
    values = (values ^ (values >> 32)) * np.uint64(SECOND_BASE)
    return values ^ (values >> 32)


def extend_hashes(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining each prefix hash with the hash of the last element."""
    return mix64(prefix_hashes * np.uint64(FIRST_BASE) + element_hashes)


class RollingHash:
    """Rabin-Karp hashes of all sliding windows of a sequence, in constant time per window regardless of width.

    A window's polynomial is the difference of two prefix sums, multiplied by the inverse base power at its start.
    """

    def __init__(self, base: int = FIRST_BASE):
        self._base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray, width: int) -> np.ndarray:
        size = len(values)
        if size < width:
            return np.empty(0, np.uint64)
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, self._base, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(self._base, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self._powers[:size], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._inverse_powers[
            : size - width + 1
        ]


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals within each group. Group ids are zero-based.

    The input must be sorted by group and start. Returns the first input row index, start and end of each result.
    """
    if not len(starts):
        return np.empty(0, np.int64), starts, ends
    group_offsets = group_ids * (int(ends.max()) + 1)
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    first_indices = np.flatnonzero(
        np.concatenate([[True], (starts + group_offsets)[1:] > running_max_end[:-1]])
    )
    return (
        first_indices,
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )
