"""A semi-Markov conditional random field: labels whole segments of a token sequence.

A segmentation's score is the sum of its segments' scores; a segment is one
token outside any entity, with score 0, or up to ``MAX_TOKENS`` tokens of an
entity, scored by features of the whole span and by whether an entity ends
right before it. Boundaries and types are thus chosen together, by dynamic
programming whose cost is linear in the number of tokens.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

MAX_TOKENS = 5
#: A segment: first token, token after the last, and type.
Segment = tuple[int, int, str]
#: The features of the span of tokens [begin, end), or None if it can't be an entity.
Features = Callable[[int, int], Sequence[str] | None]


def _add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


class SegmentModel:
    """Weights by (type, feature), trained by gradient steps on the log likelihood."""

    def __init__(self, types: Sequence[str], weights: dict[tuple[str, str], float] | None = None) -> None:
        self.types = tuple(types)
        self.weights = defaultdict(float, weights or {})

    def _candidates(self, length: int, features: Features) -> list[list[tuple[int, str, float, Sequence[str]]]]:
        """By end, the entity segments ``(begin, type, score, features)``."""
        by_end: list[list[tuple[int, str, float, Sequence[str]]]] = [[] for _ in range(length + 1)]
        for begin in range(length):
            for end in range(begin + 1, min(length, begin + MAX_TOKENS) + 1):
                found = features(begin, end)
                if found is not None:
                    for kind in self.types:
                        by_end[end].append((begin, kind, sum(self.weights[kind, f] for f in found), found))
        return by_end

    def best(self, length: int, features: Features) -> list[Segment]:
        """The entities of the highest-scoring segmentation, in order."""
        # For each place, the best score with an entity ending there and without.
        value = [(-math.inf, 0.0)]
        back: list[tuple] = [(None, None)]
        joint = self.weights["", "adjacent"]
        for end, candidates in enumerate(self._candidates(length, features)[1:], 1):
            outside = max((value[end - 1][k], k) for k in (0, 1))
            inside, origin = -math.inf, None
            for begin, kind, score, _ in candidates:
                before = max((value[begin][0] + joint, 0), (value[begin][1], 1))
                if before[0] + score > inside:
                    inside, origin = before[0] + score, (begin, kind, before[1])
            value.append((inside, outside[0]))
            back.append((origin, outside[1]))
        found, end, state = [], length, int(value[length][1] >= value[length][0])
        while end > 0:
            if state == 0:
                begin, kind, state = back[end][0]
                found.append((begin, end, kind))
                end = begin
            else:
                state, end = back[end][1], end - 1
        return found[::-1]

    def step(self, length: int, features: Features, truth: set[Segment], rate: float) -> None:
        """One gradient step: the true segments' features up, all segments' expected features down."""
        joint = self.weights["", "adjacent"]
        by_end = self._candidates(length, features)
        ahead = [(-math.inf, 0.0)]
        for end in range(1, length + 1):
            inside = -math.inf
            for begin, _, score, _ in by_end[end]:
                inside = _add(inside, score + _add(ahead[begin][0] + joint, ahead[begin][1]))
            ahead.append((inside, _add(*ahead[end - 1])))
        total = _add(*ahead[length])
        behind = [(-math.inf, -math.inf)] * length + [(0.0, 0.0)]
        # behind[i]: what can follow place i after an entity, and after a token outside.
        starts: list[list[tuple[int, str, float, Sequence[str]]]] = [[] for _ in range(length + 1)]
        for end, candidates in enumerate(by_end):
            for begin, kind, score, found in candidates:
                starts[begin].append((end, kind, score, found))
        for place in range(length - 1, -1, -1):
            entity = -math.inf
            for end, _, score, _ in starts[place]:
                entity = _add(entity, score + behind[end][0])
            behind[place] = (_add(entity + joint, behind[place + 1][1]), _add(entity, behind[place + 1][1]))
        change: dict[tuple[str, str], float] = defaultdict(float)
        for end, candidates in enumerate(by_end):
            for begin, kind, score, found in candidates:
                before, rest = ahead[begin], score + behind[end][0] - total
                adjacent = math.exp(min(0.0, before[0] + joint + rest))
                chance = adjacent + math.exp(min(0.0, before[1] + rest))
                gain = ((begin, end, kind) in truth) - chance
                for feature in found:
                    change[kind, feature] += gain
                change["", "adjacent"] -= adjacent
        ends = {end for _, end, _ in truth}
        change["", "adjacent"] += sum(begin in ends for begin, _, _ in truth)
        for key, gain in change.items():
            self.weights[key] += rate * (gain - 0.001 * self.weights[key])
