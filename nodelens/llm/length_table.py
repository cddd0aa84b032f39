"""A compact hash table mapping short byte strings to small integers, with vectorized lookups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from nodelens.llm.tokenization import flatten_binary_array

MAX_KEY_BYTES = 15
ABSENT = -1

_SLOT_BYTES = MAX_KEY_BYTES + 1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class LengthTable:
    """Open-addressing hash table with linear probing, a maximum load factor of 0.5 and 17 bytes per slot.

    Slots store the full key rather than its hash, so lookups have no false positives.
    """

    def __init__(self, keys: pa.Array, lengths: Sequence[int]):
        self._bits = max(2 * len(keys) - 1, 1).bit_length()
        self._keys = np.zeros((2**self._bits, 2), np.uint64)
        self._lengths = np.full(2**self._bits, ABSENT, np.int8)
        packed = _pack_keys(keys)
        for key, slot, length in zip(
            packed, self._home_slots(packed).tolist(), lengths
        ):
            if key.any() and length <= np.iinfo(np.int8).max:
                while self._lengths[slot] != ABSENT:
                    slot = (slot + 1) % len(self._lengths)
                self._keys[slot], self._lengths[slot] = key, length

    def look_up(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or ``ABSENT``. Oversized keys and values are never stored."""
        packed = _pack_keys(keys)
        lengths = np.full(len(keys), ABSENT, np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(packed)
        while len(pending):
            is_hit = (self._keys[slots] == packed[pending]).all(axis=1)
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] != ABSENT)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths

    def _home_slots(self, packed: np.ndarray) -> np.ndarray:
        hashes = (packed[:, 0] * _GOLDEN_RATIO + packed[:, 1]) * _GOLDEN_RATIO
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


def _pack_keys(keys: pa.Array) -> np.ndarray:
    """Pack each key into two zero-padded uint64s with length + 1 in the last byte. Oversized keys become all zeros."""
    data, offsets = flatten_binary_array(keys)
    sizes = np.diff(offsets)
    sizes[sizes > MAX_KEY_BYTES] = -1
    slots = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _SLOT_BYTES)), _SLOT_BYTES
    )[offsets[:-1]]
    slots *= np.arange(_SLOT_BYTES) < sizes[:, None]
    slots[:, -1] = sizes + 1
    return slots.view(np.uint64)
