"""Connected components of links that share grid cells (road corridors).

Links sharing a cell are adjacent. Instead of emitting every pair of links in
a cell, each link in a cell is tied to the cell's least link only: the
resulting star edges have the same components and their number grows with
(link, cell) rows, not with their square.

Components come from iterative minimum-label propagation with pointer
jumping: each round every link takes the least label among itself and its
neighbours, then jumps to its label's label. Labels only decrease, so the loop
ends; each round is written to the shared checkpoint folder, which bounds the
lineage and lets a lost executor recover from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import materialize


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Undirected edges (src, dst) tying each member of a group to the group's least member."""
    least = memberships.groupBy(group).agg(F.min(node).alias("_least"))
    ties = memberships.join(least, group).where(F.col(node) != F.col("_least"))
    one_way = ties.select(F.col(node).alias("src"), F.col("_least").alias("dst"))
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` where ``label`` is the least node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` in both
    directions.
    """
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        own = labels.select("node", "label", F.col("label").alias("old"))
        offers = edges.join(labels, edges.dst == labels.node).select(F.col("src").alias("node"), "label", F.lit(None).alias("old"))
        hooked = own.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, hooked.label == parent._p, "left")
        jumped = materialize(jumped.select("node", F.least("label", F.coalesce("_pl", "label")).alias("label"), "old"))
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels


def link_corridors(link_cells: DataFrame) -> DataFrame:
    """Each link of ``link_cells`` with its corridor: the least link id reachable through shared cells.

    ``corridor_links`` is the number of links in the corridor. The result does
    not depend on row order.
    """
    nodes = link_cells.select(F.col("link_id").alias("node")).distinct()
    edges = materialize(star_edges(link_cells, "link_id", "cell_id_500"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("corridor_links"))
    out = labels.join(sizes, "label")
    return out.select(F.col("node").alias("link_id"), F.col("label").alias("corridor_id"), "corridor_links")
