"""Bit-sliced Hamming comparison: each machine word compares one fingerprint with a block of 64 others."""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.block_tables import FINGERPRINT_BITS
from riskloom.llm.tasks import enumerate_runs, iter_slices_by_size

LANES = 64
ALL_LANES = ~np.uint64(0)
EARLY_EXIT_CHECK_INTERVAL = 8
COMPARISON_BATCH_SIZE = 8192


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into rows of bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words; the inverse of :func:`unpack_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of the block's ``i``-th fingerprint."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).T).reshape(
        FINGERPRINT_BITS, len(padded) // LANES
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block; return the probe and lane indices within the radius.

    Distances accumulate in vertical counters, one word per binary digit. A carry-save adder consumes two planes at
    a time. The counters are biased so that they overflow when a distance exceeds the radius, which clears that lane
    from the mask. A comparison exits early once all its lanes are cleared.
    """
    num_digits = max(1, radius.bit_length())
    bias = (1 << num_digits) - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES * np.uint64(bias >> digit & 1))
        for digit in range(num_digits)
    ]
    probe_indices, one = np.arange(len(probes)), np.uint64(1)
    for bit in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[plane, blocks] ^ -(probes >> np.uint64(plane) & one)
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % EARLY_EXIT_CHECK_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counters = (
                values[active]
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    match_indices, lane_indices = np.nonzero(unpack_bits(lane_masks))
    return probe_indices[match_indices], lane_indices


def find_pairs_in_cells(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs that share a cell and are within ``radius``, as two-row arrays of bounded length.

    The input must be sorted by cell.
    """
    sizes = np.unique(cells, return_counts=True)[1]
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    unsigned = fingerprints.view(np.uint64)
    planes = to_bit_planes(unsigned)
    # Compare each fingerprint with those that follow it in its cell.
    first = np.arange(1, len(fingerprints) + 1)
    last = np.repeat(np.cumsum(sizes), sizes) - 1
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    for batch_slice in iter_slices_by_size(block_counts, COMPARISON_BATCH_SIZE):
        probe, block_offset = enumerate_runs(block_counts[batch_slice])
        probe += batch_slice.start
        block = first[probe] // LANES + block_offset
        skip_low = np.maximum(first[probe] - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - 1 - last[probe], 0).astype(
            np.uint64
        )
        matches, lane = find_lanes_within_radius(
            planes,
            unsigned[probe],
            block,
            (ALL_LANES << skip_low) & (ALL_LANES >> skip_high),
            radius,
        )
        yield fingerprints[np.stack([probe[matches], block[matches] * LANES + lane])]
