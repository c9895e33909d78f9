"""Suffix arrays in numpy: refinement by doubling, and strings that several of them share."""

from __future__ import annotations

import numpy as np


#: Strings that are compared at a time; bounds the memory of a task.
COMPARED = 1 << 15


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``data``, sorted; one that begins another comes first.

    With ``depth``, suffixes that agree on so many bytes may come in any order.

    Larsson and Sadakane's refinement: groups that agree on h bytes are sorted by the
    group of the suffix h bytes later, so each step doubles h and leaves single
    suffixes alone.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(key)
    new = np.ones(n, dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    group = np.empty(n, dtype=np.int64)  # a group is named by its first place
    group[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    h = 8
    while True:
        first = np.append(new, True)
        open_places = np.flatnonzero(~(first[:-1] & first[1:]))
        if not len(open_places) or (depth is not None and h >= depth):
            return order
        member = order[open_places]
        after = member + h
        own, later = group[member], np.where(after < n, group[np.minimum(after, n - 1)], n - 1 - after)
        # Both in one number, which sorts faster; texts are far below 2**31 bytes.
        inner = np.argsort((own << 32) + later + h)
        member, own, later = member[inner], own[inner], later[inner]
        order[open_places] = member
        split = np.ones(len(member), dtype=bool)
        split[1:] = (own[1:] != own[:-1]) | (later[1:] != later[:-1])
        new[open_places] = split
        group[member] = open_places[np.maximum.accumulate(np.where(split, np.arange(len(member)), 0))]
        h *= 2


def _new_strings(windows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether the string at each place differs from the one at the place before."""
    new = np.ones(len(place), dtype=bool)
    for low in range(1, len(place), COMPARED):
        at = place[low - 1:low + COMPARED]
        strings = windows[at]
        new[low:low + COMPARED] = (strings[1:] != strings[:-1]).any(1)
    return new


def repeated_strings(data: np.ndarray, starts: np.ndarray, rank: np.ndarray, width: int,
                     shard_bytes: int = 1 << 22) -> np.ndarray:
    """True where a ``width``-byte string begins that also begins at a place of lower rank.

    ``data`` holds strings that begin at ``starts``; matches never leave them.
    ``rank`` orders all places.  Shards of whole strings have a suffix array each; the
    sorted strings of one shard are then looked up in the others by binary search.
    """
    n = len(data)
    ends = np.append(starts[1:], n)
    room = np.repeat(ends, ends - starts) - np.arange(n) >= width
    if not room.any():
        return room
    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    lowest_rank = np.full(n, np.iinfo(np.int64).max)
    shards = []  # places with room, the distinct string of each, and each string's lowest rank and text
    low = 0
    while low < len(starts):
        high = max(int(np.searchsorted(ends, starts[low] + shard_bytes, side="right")), low + 1)
        a, b = starts[low], ends[high - 1]
        order = suffix_array(data[a:b], width)
        place = a + order[room[a:b][order]]
        new = _new_strings(windows, place)
        member, string = np.flatnonzero(new), np.cumsum(new) - 1
        lowest = np.minimum.reduceat(rank[place], member) if len(member) else rank[:0]
        several = low > 0 or high < len(starts)
        text = np.ascontiguousarray(windows[place[member]]).view(f"S{width}").ravel() if several else None
        shards.append((place, string, lowest, text))
        low = high
    for place, string, lowest, text in shards:
        best = lowest.copy()
        for _, _, theirs, other in shards if len(shards) > 1 and len(text) else ():
            if len(other):
                spot = np.minimum(np.searchsorted(other, text), len(other) - 1)
                best = np.where(other[spot] == text, np.minimum(best, theirs[spot]), best)
        lowest_rank[place] = best[string]
    return room & (lowest_rank < rank)
