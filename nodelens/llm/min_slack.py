"""Minimum bin slack packing over a length histogram (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Runtime depends only on the capacity, not on the item count: each bin pattern is repeated as often as
the items allow, which at least halves the remaining count of one of its lengths.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class SplitPlan(NamedTuple):
    """A plan to split each item whose length is in ``lengths`` into parts of length ``part`` plus a remainder."""

    lengths: frozenset[int]
    part: int

    def applied_to(self, histogram: Mapping[int, int]) -> Counter:
        """Return the length histogram after splitting."""
        result = Counter()
        for length, count in histogram.items():
            num_parts, remainder = (
                divmod(length, self.part) if length in self.lengths else (0, length)
            )
            result[self.part] += num_parts * count
            result[remainder] += count if remainder else 0
        return +result


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> SplitPlan:
    """Plan splits so the bin count exceeds its lower bound by at most the fraction ``max_waste``, rounded up.

    Nothing is split if whole items meet that limit. Otherwise, only lengths in bins whose slack exceeds that
    fraction are split: first into parts of half the capacity, then a quarter, and so on.
    """
    max_bins = math.ceil(-(-_total_length(histogram) // capacity) * (1 + max_waste))
    bin_plan, split_plan = list(plan_bin_patterns(histogram, capacity)), SplitPlan(
        frozenset(), capacity
    )
    split_candidates = {
        length
        for pattern, _ in bin_plan
        if _total_length(pattern) * (1 + max_waste) < capacity
        for length in pattern
    }
    while split_plan.part > 1 and sum(num_bins for _, num_bins in bin_plan) > max_bins:
        part_length = split_plan.part // 2
        split_plan = SplitPlan(
            frozenset(length for length in split_candidates if length > part_length),
            part_length,
        )
        bin_plan = plan_bin_patterns(split_plan.applied_to(histogram), capacity)
    return split_plan


def plan_bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns (item counts by length) and their bin counts, covering every item exactly once.

    Each pattern starts with the longest remaining item and adds the items that minimize slack.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        ) + Counter([longest])
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the item counts by length with the largest sum within ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Backtracking takes the fewest items of
    each length that leave a remainder reachable with the earlier lengths.
    """
    reachable = 1
    capacity_mask = 2 ** (capacity + 1) - 1
    history = []
    for length, count in available.items():
        if length <= capacity:
            history.append((length, reachable))
            for _ in range(min(count, capacity // length)):
                reachable |= (reachable << length) & capacity_mask
            if reachable >> capacity:
                break
    selected = Counter()
    remainder = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remainder & 1:
            selected[length] += 1
            remainder -= length
    return selected


def _total_length(counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in counts.items())
