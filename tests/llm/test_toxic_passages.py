"""Maximal scoring segments against their definition, and in linear time."""

from __future__ import annotations

import random
import time

import numpy as np

from roadpulse.llm.toxicity import passages


def by_definition(scores):
    """The best segment, then the same left and right of it; among equal ones the shortest."""

    def within(start, end):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, _, a, b = best
        return [*within(start, a), (a, b - 1, total), *within(b, end)]

    return within(0, len(scores))


def test_segments_are_the_maximal_ones():
    pick = random.Random(8)
    for _ in range(400):
        other = -pick.choice([1, 2])
        scores = [pick.choice([other, other, 1.37, 2.11, 3.73]) + pick.random() / 100 for _ in range(pick.randint(0, 14))]
        scores = [s if s > 0 else other for s in scores]
        places = np.array([i for i, s in enumerate(scores) if s > 0], np.int64)
        found = passages(np.array([scores[i] for i in places]), places, other)
        wanted = by_definition(scores)
        assert [f[:2] for f in found] == [w[:2] for w in wanted]
        assert np.allclose([f[2] for f in found], [w[2] for w in wanted])


def test_very_long_toxic_texts():
    places = np.arange(0, 600_000, 3)
    start = time.process_time()
    assert len(passages(np.full(len(places), 1.0), places, -1.0)) == len(places)
    assert time.process_time() - start < 5
