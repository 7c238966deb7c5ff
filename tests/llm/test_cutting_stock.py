"""Plans for filling sequences, against bounds that hold for every plan."""

import random
from collections import Counter

import numpy as np
import pytest

from dropstream.llm.cutting_stock import Knapsack, plan, solve_patterns


def fewest(pieces, room):
    """The fewest sequences for a handful of pieces, by trying every place of each."""
    best = len(pieces)

    def place(i, fill):
        nonlocal best
        if len(fill) >= best:
            return
        if i == len(pieces):
            best = len(fill)
            return
        for j in range(len(fill)):
            if fill[j] + pieces[i] <= room:
                place(i + 1, [*fill[:j], fill[j] + pieces[i], *fill[j + 1 :]])
        place(i + 1, [*fill, pieces[i]])

    place(0, [])
    return best


def test_knapsack_finds_the_best_pattern_with_each_length():
    lengths, prices, room = np.array([3, 5, 7, 11]), np.array([0.2, 0.45, 0.5, 0.9]), 23
    knapsack = Knapsack(lengths, prices, room)
    counts = [c for c in np.ndindex(8, 5, 4, 3) if np.dot(c, lengths) <= room]
    for place in range(len(lengths)):
        best = max(np.dot(c, prices) for c in counts if c[place])
        held = dict(knapsack.pattern(place))
        assert held[place] >= 1 and sum(lengths[p] * n for p, n in held.items()) <= room
        assert sum(prices[p] * n for p, n in held.items()) == pytest.approx(best) == knapsack.holding[place]


def test_program_comes_close_to_its_bound():
    # About ten pieces of each length, the case in which exchanging single patterns stalls.
    pick = random.Random(2)
    demand = Counter(min(1023, int(pick.expovariate(1 / 400)) + 1) for _ in range(10_000))
    patterns, bound = solve_patterns(demand, 1024)
    assert bound >= sum(n * times for n, times in demand.items()) / 1024 - 1e-6
    assert sum(amount for _, amount in patterns) <= 1.002 * bound
    covered = Counter()
    for pattern, amount in patterns:
        assert sum(n * times for n, times in pattern.items()) <= 1024
        covered.update({n: times * amount for n, times in pattern.items()})
    assert all(covered[n] >= 0.98 * times for n, times in demand.items())
    assert sum(times for _, times in plan(demand, 1024)) <= 1.002 * bound + 1


def test_plans_place_each_piece_once_in_few_sequences():
    pick = random.Random(3)
    for _ in range(150):
        room = pick.choice([10, 30, 100])
        pieces = [pick.randint(1, room - 1) for _ in range(pick.randint(1, 9))]
        chosen, used = plan(Counter(pieces), room), Counter()
        for pattern, times in chosen:
            assert times > 0 and sum(n * k for n, k in pattern.items()) <= room
            used.update({n: k * times for n, k in pattern.items()})
        assert used == Counter(pieces)
        assert sum(times for _, times in chosen) <= fewest(sorted(pieces, reverse=True), room) + 1
    assert plan({}, 10) == []
