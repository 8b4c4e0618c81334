"""The links kept for grouping join what all links join."""

from __future__ import annotations

import random

import pyarrow as pa

from roadpulse.llm.near_duplicates import _fewest_links


def groups(links):
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    return {frozenset(g) for g in group.values()}


def test_same_groups_from_fewer_links():
    pick = random.Random(2)
    for _ in range(100):
        links = [(pick.randint(-5, 40), pick.randint(-5, 40)) for _ in range(pick.randint(1, 60))]
        links = [link for link in links if link[0] != link[1]]
        batches = [pa.RecordBatch.from_pydict({"src": [a for a, _ in part], "dst": [b for _, b in part]}) for part in (links[::2], links[1::2]) if part]
        (kept,) = _fewest_links(iter(batches))
        kept = list(zip(kept["src"].to_pylist(), kept["dst"].to_pylist()))
        assert groups(kept) == groups(links)
        assert len(kept) == len({src for src, _ in kept})
        assert all(dst < src for src, dst in kept)
