"""Suffix arrays in linear time, by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(letters: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order; a suffix comes before its extensions.

    Suffixes start out in groups by first letter. Groups are taken in descending order; each
    member points to the nearest suffix before it in a smaller group. Those pointed at grow
    by the members' prefix, once for each member, so they move to new groups right behind
    their own, the more members the further. In the end every group shares its longest
    Lyndon prefix, and suffixes of one group are ordered like what follows that prefix. So
    one pass in ascending order puts each suffix into its group's next free place, just when
    what follows it has been placed, and no group is sorted or named anew.
    """
    n = len(letters)
    by_letter = defaultdict(list)
    for i, letter in enumerate(letters):
        by_letter[letter].append(i)
    order: list[int] = []  # suffixes by group
    group, ends = [0] * n, [0] * (n + 1)  # a group is named by where it starts in ``order``
    for letter in sorted(by_letter):
        start = len(order)
        order += by_letter[letter]
        ends[start] = len(order)
        for i in by_letter[letter]:
            group[i] = start
    place, before = [0] * n, [-1] * n
    for at, i in enumerate(order):
        place[i] = at

    high = n
    while high:
        low = group[order[high - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        by_times = defaultdict(list)
        for j, times in pointed.items():
            by_times[times].append(j)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for j in by_times[times]:  # to the end of their group
                old = group[j]
                end = ends[old] = ends[old] - 1
                at, other = place[j], order[end]
                order[at], place[other], order[end], place[j] = other, at, j, end
                moved[old] = moved.get(old, 0) + 1
            for old, count in moved.items():  # which becomes a group of its own
                start = ends[old]
                ends[start] = start + count
                for j in order[start : start + count]:
                    group[j] = start
        high = low

    found, free, placed = [0] * n, list(range(n)), [False] * n
    for at in range(-1, n - 1):
        i = n - 1 if at < 0 else found[at] - 1
        while i >= 0 and not placed[i]:
            found[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = before[i]
    return found
