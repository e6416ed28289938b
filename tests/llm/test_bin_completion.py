"""The search for fewer sequences, against the optimum over all subsets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from songlake.llm.packing import complete_bins, n_sequences, patterns


def optimum(pieces: list[int], room: int) -> int:
    """Fewest sequences: for every subset, the fewest with the fullest last one free for more."""
    best = [(0, room)] + [(len(pieces) + 1, 0)] * ((1 << len(pieces)) - 1)
    for some in range(len(best)):
        n, filled = best[some]
        for i, piece in enumerate(pieces):
            if not some >> i & 1:
                more = (n, filled + piece) if filled + piece <= room else (n + 1, piece)
                best[some | 1 << i] = min(best[some | 1 << i], more)
    return best[-1][0]


def check(found, counts, room):
    used = np.zeros_like(counts)
    for times, lengths in found:
        assert sum(lengths) <= room and times > 0
        for length in lengths:
            used[length] += times
    assert (used == counts).all()
    return n_sequences(found)


def test_small_counts_reach_the_optimum_from_any_start():
    rng = random.Random(3)
    for _ in range(300):
        room = rng.choice([20, 50, 100])
        pieces = [rng.randrange(1, rng.choice([room, room // 2]) + 1) for _ in range(rng.randrange(1, 10))]
        counts = np.bincount(pieces, minlength=room + 1)
        alone = [(1, [piece]) for piece in pieces]
        assert check(complete_bins(counts, room, alone), counts, room) == check(patterns(counts, room), counts, room) == optimum(pieces, room)


@pytest.mark.parametrize(
    ("pieces", "fewest"),
    [({1122: 1000, 1020: 1000, 816: 2000, 714: 1000, 612: 2000, 306: 1000}, 3000), ({1068: 300, 310: 600, 180: 600}, 300), ({2048: 5}, 5), ({}, 0)],
)
def test_large_groups_of_equal_pieces(pieces, fewest):
    counts = np.zeros(2049, np.int64)
    for length, n in pieces.items():
        counts[length] = n
    assert check(patterns(counts, 2048), counts, 2048) == fewest
