"""The cutting-stock linear program by column generation.

Pieces of many lengths are to fill as few sequences of equal room as possible. A
pattern is a set of lengths that fit into one sequence. The program chooses how
often each pattern is used; it knows few patterns at first, and a knapsack dynamic
program over the prices of the lengths finds the ones worth adding. Its size
depends on the number of different lengths only, never on the number of pieces.

The program is solved by an interior-point method: with many lengths that occur
about equally often, exchanging one pattern at a time hardly moves.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


#: Varied patterns for each length that the program starts with.
VARIED = 5


class Knapsack:
    """The most valuable lengths, repeats allowed, for every room up to ``room``."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, room: int):
        self.lengths, self.room = lengths, room
        self.value = np.zeros(room + 1)
        self._last = np.zeros(room + 1, int)
        self._used = np.zeros(room + 1, int)
        upto = np.searchsorted(lengths, np.arange(room + 1), side="right")
        for size in range(1, room + 1):
            self.value[size], self._used[size] = self.value[size - 1], self._used[size - 1]
            if upto[size]:
                gains = prices[: upto[size]] + self.value[size - lengths[: upto[size]]]
                top = int(gains.argmax())
                if gains[top] > self.value[size]:
                    self.value[size], self._last[size], self._used[size] = gains[top], top, size
        #: The value of the best pattern that holds each length.
        self.holding = prices + self.value[room - lengths]

    def pattern(self, place: int) -> tuple[tuple[int, int], ...]:
        """The best pattern that holds the length at ``place``, as (place, times)."""
        held, size = Counter({place: 1}), self._used[self.room - self.lengths[place]]
        while size > 0:
            held[int(self._last[size])] += 1
            size = self._used[size - self.lengths[self._last[size]]]
        return tuple(sorted(held.items()))


class Master:
    """The program over the patterns known so far: cover ``need`` with the fewest sequences.

    ``amounts`` says how often each pattern is used, ``prices`` what one more piece of
    each length costs. Both stay inside their bounds, so that each ``solve`` can go on
    from the last one after patterns were added.
    """

    def __init__(self, need: np.ndarray, prices: np.ndarray):
        self.need, self.prices = need, prices
        self.patterns: dict[tuple[tuple[int, int], ...], None] = {}
        self.amounts = np.zeros(0)
        self.surplus = np.ones(len(need))
        self._entries = np.zeros((3, 0))
        self._pairs = np.zeros((3, 0))

    def add(self, patterns: set[tuple[tuple[int, int], ...]], amount: float) -> int:
        new = [p for p in sorted(patterns) if p not in self.patterns]
        first = len(self.patterns)
        entries = [(place, first + i, times) for i, p in enumerate(new) for place, times in p]
        pairs = [(a * len(self.need) + b, first + i, m * n) for i, p in enumerate(new) for a, m in p for b, n in p]
        self.patterns.update(dict.fromkeys(new))
        self.amounts = np.concatenate([self.amounts, np.full(len(new), amount)])
        self._entries = np.hstack([self._entries, np.array(entries, float).reshape(-1, 3).T])
        self._pairs = np.hstack([self._pairs, np.array(pairs, float).reshape(-1, 3).T])
        return len(new)

    def solve(self, gap: float, steps: int = 60) -> None:
        """Newton steps towards the optimum until cost and bound are within ``gap`` of each other."""
        count, size = len(self.need), len(self.amounts)
        row, column = self._entries[:2].astype(int)
        cell, pair_column = self._pairs[:2].astype(int)
        times, squares = self._entries[2], self._pairs[2]
        covered = lambda x: np.bincount(row, times * x[column], count)
        worth = lambda y: np.bincount(column, times * y[row], size)
        x, s, y = self.amounts, self.surplus, self.prices
        # How far each pattern costs more than its pieces are worth, and each price is above zero.
        z, w = np.maximum(1 - worth(y), 1e-4), np.maximum(y, 1e-7)
        for _ in range(steps):
            short, dear, below = self.need - covered(x) + s, 1 - worth(y) - z, y - w
            apart = x @ z + s @ w
            if apart <= gap * x.sum() and np.abs(short).sum() <= gap * self.need.sum() and np.abs(dear).max() < gap:
                break
            aim = 0.1 * apart / (size + count)
            to_x, to_s = (aim - x * z - x * dear) / z, (aim - s * w - s * below) / w
            normal = np.bincount(cell, squares * (x / z)[pair_column], count * count).reshape(count, count)
            normal[np.diag_indices(count)] += s / w
            dy = np.linalg.solve(normal, short - covered(to_x) + to_s)
            dz, dw = dear - worth(dy), below + dy
            dx, ds = (aim - x * z - x * dz) / z, (aim - s * w - s * dw) / w
            reach = lambda pairs: min(1.0, *(0.95 / max(1e-12, float((-d / v).max())) for v, d in pairs))
            primal, dual = reach([(x, dx), (s, ds)]), reach([(z, dz), (w, dw)])
            x, s = x + primal * dx, s + primal * ds
            y, z, w = y + dual * dy, z + dual * dz, w + dual * dw
        self.amounts, self.surplus, self.prices = x, s, y


def _varied(lengths: np.ndarray, counts: np.ndarray, room: int) -> set[tuple[tuple[int, int], ...]]:
    """Patterns of many kinds to start with: each length with others drawn by how often
    they occur, until one length fills the rest exactly."""
    draw, place_of = np.random.default_rng(0), {int(n): place for place, n in enumerate(lengths)}
    below, patterns = np.concatenate([[0], counts.cumsum()]), set()
    for place, length in enumerate(map(int, lengths)):
        for turn in range(VARIED):
            held, left = Counter({place: 1}), room - length
            while left >= lengths[0]:
                if left in place_of and turn < held.total():
                    other = place_of[left]
                else:
                    fitting = below[np.searchsorted(lengths, left, side="right")]
                    other = int(np.searchsorted(below, draw.random() * fitting, side="right")) - 1
                held[other] += 1
                left -= int(lengths[other])
            patterns.add(tuple(sorted(held.items())))
    return patterns


def solve_patterns(demand: dict[int, int], room: int, gap: float = 0.001) -> tuple[list[tuple[Counter, float]], float]:
    """``(patterns, bound)``: how often to use each pattern, fractions allowed, so that every
    length in ``demand`` is covered; and the number of sequences that no plan can beat.

    Patterns are added until the sequences used are within ``gap`` of the bound.
    """
    lengths = np.array(sorted(demand))
    counts = np.array([demand[int(n)] for n in lengths], float)
    # Counts of about one keep the numbers of every corpus in the same range.
    scale = counts.mean()
    master = Master(counts / scale, lengths / room * 0.9)
    master.add({((place, room // int(length)),) for place, length in enumerate(lengths)}, 1.0)
    master.add(_varied(lengths, counts, room), 0.1)
    # Even sequences without any padding hold no more than their room.
    bound, near = float(master.need @ lengths) / room, 0.1
    while True:
        master.solve(near)
        prices = np.maximum(master.prices, 0)
        knapsack = Knapsack(lengths, prices, room)
        dearest = float(knapsack.value[room])
        bound = max(bound, float(prices @ master.need) / dearest)
        used = float(master.amounts.sum())
        if used <= (1 + gap) * bound:
            break
        worthy = np.flatnonzero(knapsack.holding > 1 + gap / 10)
        added = master.add({knapsack.pattern(int(place)) for place in worthy}, 0.01)
        master.prices = prices / max(dearest, 1.0) * 0.99
        if not added and near <= gap / 8:
            break
        near = max(min(near / 2, (used / bound - 1) / 4), gap / 8)
    named = [Counter({int(lengths[place]): n for place, n in p}) for p in master.patterns]
    return [(p, float(a) * scale) for p, a in zip(named, master.amounts)], bound * scale


def _fill(left: Counter, room: int) -> Counter:
    """The fullest sequence that holds the longest piece of ``left``: subset sums as bits."""
    first = max(left)
    space = room - first
    left = left - Counter({first: 1})
    reached, steps = 1, []
    mask = (1 << (space + 1)) - 1
    for length in sorted((n for n in left if n <= space), reverse=True):
        for _ in range(min(left[length], space // length)):
            grown = (reached | reached << length) & mask
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
            if reached >> space & 1:
                break
        if reached >> space & 1:
            break
    size, chosen = reached.bit_length() - 1, Counter({first: 1})
    for length, before in reversed(steps):
        if not before >> size & 1:
            chosen[length] += 1
            size -= length
    return chosen


def _greedy(demand: dict[int, int], room: int) -> list[tuple[Counter, int]]:
    """Full sequences one after the other, each used until one of its lengths runs out."""
    left, chosen = Counter(demand), []
    while left:
        pattern = _fill(left, room)
        times = min(left[length] // n for length, n in pattern.items())
        chosen.append((pattern, times))
        left -= Counter({length: n * times for length, n in pattern.items()})
    return chosen


def plan(demand: dict[int, int], room: int) -> list[tuple[Counter, int]]:
    """Whole-numbered patterns that use each length exactly as often as ``demand`` says.

    The program's patterns are rounded, the most used first, and the program is solved
    again for what this leaves, as long as that places most of it. Only the last few
    pieces are put together greedily, each sequence as full as it can be.
    """
    left = Counter({int(k): int(v) for k, v in demand.items() if v > 0})
    chosen: list[tuple[Counter, int]] = []
    placed = left.total()
    while left and 2 * placed >= left.total():
        placed = 0
        patterns, _ = solve_patterns(left, room)
        for pattern, amount in sorted(patterns, key=lambda p: -p[1]):
            times = min(round(amount), *(left[length] // n for length, n in pattern.items()))
            if times > 0:
                chosen.append((pattern, times))
                left.subtract({length: n * times for length, n in pattern.items()})
                placed += times * pattern.total()
        left = +left
    return chosen + _greedy(left, room)
