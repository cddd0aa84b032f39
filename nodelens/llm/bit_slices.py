"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from nodelens.llm.block_tables import BITS
from nodelens.llm.tiles import expand_ranges

LANES = 64
PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` within Hamming distance ``radius``, for ``j`` in ``starts[i]:ends[i]``.

    Fingerprints are stored in blocks of 64. Bit plane ``p`` of a block is one word holding bit ``p`` of
    each fingerprint, one per lane. Distances to a query are accumulated in the same layout, one word per
    counter bit. Counters are initialized to overflow when the distance exceeds the radius, and a block is
    pruned once all its lanes have overflowed.
    """
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T.copy()
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    broadcast_bits = bits * _LOW_LANE_MASKS[LANES]
    initial_mask_idx = [
        0 if radius >> bit & 1 else LANES for bit in range(max(radius.bit_length(), 1))
    ]

    for queries, blocks in expand_ranges(
        starts // LANES, np.where(starts < ends, -(-ends // LANES), starts // LANES)
    ):
        active = _lane_mask_before(ends[queries], blocks) & ~_lane_mask_before(
            starts[queries], blocks
        )
        counters = np.repeat(
            _LOW_LANE_MASKS[initial_mask_idx, None], len(queries), axis=1
        )
        for plane in range(0, BITS, 2):
            differences = (
                planes[p, blocks] ^ broadcast_bits[p, queries]
                for p in (plane, plane + 1)
            )
            active &= ~_carry_save_add(counters, *differences)
            if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
                idx = np.flatnonzero(active)
                queries, blocks, active, counters = (
                    queries[idx],
                    blocks[idx],
                    active[idx],
                    counters.take(idx, axis=1),
                )
        hits, lanes = np.nonzero(to_bit_matrix(active))
        yield queries[hits], blocks[hits] * LANES + lanes


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _carry_save_add(counters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits to each lane's counter in place and return a mask of the lanes that overflow.

    A carry-save adder adds both inputs to the lowest counter bit, so only one carry propagates to the higher bits.
    """
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane ^= carry
        carry &= ~counter_plane
    return carry


def _lane_mask_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - blocks * LANES, 0, LANES)]
