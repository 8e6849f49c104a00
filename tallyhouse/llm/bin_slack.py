"""Minimum bin slack packing (Gupta and Ho 1999; Fleszar and Hindi 2002) on a histogram of lengths.

Runtime depends on the window capacity rather than the number of pieces, because each packing pattern
is reused as many times as the remaining pieces allow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class PackingPattern:
    """A window layout with ``counts[length]`` pieces of each length, used for ``repeats`` windows."""

    counts: dict[int, int]
    repeats: int


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity`` without exceeding it, preferring long pieces.

    Solves bounded subset sum with a bitset, where bit ``s`` is set if sum ``s`` is reachable. Equal-length pieces
    are added in bundles of 1, 2, 4, etc. Backtracking uses the bitset saved before each bundle to tell if it is needed.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    bundles = []
    for length in sorted(available, reverse=True):
        remaining = min(available[length], capacity // length)
        bundle_size = 1
        while remaining and not reachable >> capacity:
            bundle_size = min(bundle_size, remaining)
            bundles.append((length, bundle_size, reachable))
            reachable |= reachable << length * bundle_size & capacity_mask
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, bundle_size, reachable_before in reversed(bundles):
        if not reachable_before >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Build packing patterns, starting each with the longest remaining piece and minimizing its slack.

    Also returns a histogram of the pieces that could not be packed within ``max_slack`` of the capacity.
    """
    remaining = +Counter(histogram)
    patterns, unplaced = [], {}
    while remaining:
        longest = max(remaining)
        counts = find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        counts[longest] += 1
        if (
            capacity - sum(length * count for length, count in counts.items())
            > max_slack
        ):
            unplaced[longest] = remaining.pop(longest)
            continue
        repeats = min(remaining[length] // count for length, count in counts.items())
        patterns.append(
            PackingPattern(dict(sorted(counts.items(), reverse=True)), repeats)
        )
        remaining -= {length: count * repeats for length, count in counts.items()}
    return patterns, unplaced
