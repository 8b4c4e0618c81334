"""Link corridors equal the connected components found by a plain union-find over the same cells."""

from __future__ import annotations

import os

from roadpulse import jobs
from roadpulse.operators.components import link_corridors


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cell = {}
    for link, cell in pairs:
        find(link)
        if cell in by_cell:
            a, b = find(link), find(by_cell[cell])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_cell[cell] = link
    groups = {}
    for link in parent:
        groups.setdefault(find(link), []).append(link)
    return {link: (min(members), len(members)) for members in groups.values() for link in members}


def test_corridors_match_union_find(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    cells = jobs.link_cells(spark, tables)
    expected = _union_find([(r["link_id"], r["cell_id_500"]) for r in cells.collect()])
    got = {r["link_id"]: (r["corridor_id"], r["corridor_links"]) for r in link_corridors(cells).collect()}
    assert got == expected


def test_chain_of_links_is_one_corridor(spark):
    # A chain a-b-c-d through shared cells, plus a lone link e; ids are made up for the test.
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3), ("d", 3), ("e", 9)]
    cells = spark.createDataFrame(rows, "link_id string, cell_id_500 int")
    got = {r["link_id"]: (r["corridor_id"], r["corridor_links"]) for r in link_corridors(cells).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}
