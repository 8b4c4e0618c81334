"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

1. Each text becomes a set of word shingles. Documents with equal sets are
   joined through a fingerprint of the set, and only the least id of each set
   goes on, so exact copies cost one row each, however many there are.
2. A SuperMinHash signature of the set is cut into bands. Documents that agree
   in a band are candidates. A band value ties its documents to the least of
   them, not to each other; the components of these ties are neighbourhoods.
3. Links exist only inside a neighbourhood. Its texts are read again and
   compared on their full sets, skipping pairs that are already connected. A
   neighbourhood above ``BLOCK_BYTES`` is dealt into blocks, and each pair of
   blocks is a task of its own, so no task holds a whole large neighbourhood.
4. The links found give the components. Those of a neighbourhood in one block are
   final; links across blocks are joined up once more.

With 44 bands of 6 values, two sets at a similarity of 0.8 share a band with
probability 1 - 2e-6, and more similar ones are surer still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.intermediates import written
from roadpulse.llm.word_hashes import mix, shingle_sets, split_words, text_slices
from roadpulse.operators.components import connected_components

BANDS, BAND_SIZE = 44, 6
SLOTS = BANDS * BAND_SIZE
BLOCK_BYTES = 8 << 20
DOCUMENT_BYTES = 1024
SIGNATURE_SLACK = 0.13

_UNSET = np.uint32(0xFFFFFFFF)
_ORDERS = np.random.default_rng(20).permuted(np.tile(np.arange(SLOTS, dtype=np.int64), (4096, 1)), axis=1)
_STEPS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def signature(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash of a non-empty set: one 32-bit value per slot.

    Each element visits all slots in a random order of its own; its value at
    step j lies in [j, j+1). A slot keeps the least value. Later steps cannot
    lower a filled slot, so the work stops once all are filled: a set of n
    elements takes about SLOTS * ln(SLOTS) / n steps.
    """
    least = np.full(SLOTS, _UNSET)
    order = (shingles & np.uint64(4095)).astype(np.int64)
    done, steps = 0, 1 + int(SLOTS * (np.log(SLOTS) + 1) / len(shingles))
    while done < SLOTS and (done == 0 or (least == _UNSET).any()):
        upto = min(SLOTS, done + steps)
        fraction = mix(shingles[:, None] + _STEPS[done:upto]) >> np.uint64(41)
        values = (np.arange(done, upto, dtype=np.uint64) << np.uint64(23)) | fraction
        np.minimum.at(least, _ORDERS[order, done:upto].ravel(), values.astype(np.uint32).ravel())
        done = upto
    return least


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    parts = signed.reshape(BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SIZE):
        keys = mix(keys * _FOLD + parts[:, k])
    return keys.view(np.int64)


def _describe(shingle_words: int):
    """Arrow function: per document its set's size, fingerprint and band keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, prints, bands = [], [], []
            for shingles in shingle_sets(split_words(batch["text"]), shingle_words):
                sizes.append(len(shingles))
                if len(shingles):
                    spread = mix(shingles ^ _FOLD)
                    prints.append(np.array([shingles.sum(), spread.sum()], np.uint64).tobytes())
                    bands.append(band_keys(signature(shingles)))
                else:
                    prints.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_print", "bands"],
            )

    return describe


def links_within(ids: np.ndarray, sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Star edges of the groups that links of at least ``least_percent`` similarity form among sets.

    Signatures order the pairs and rule out those far below the limit; every
    link is confirmed on the full sets. Pairs inside one group are skipped.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        small, large = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero((group[:i] != group[i]) & (100 * small >= least_percent * large))
        alike = (signatures[near] == signatures[i]).mean(axis=1)
        near = near[np.argsort(-alike, kind="stable")][: int((alike >= least_percent / 100 - SIGNATURE_SLACK).sum())]
        while len(near):
            other, near = near[0], near[1:]
            shared = len(np.intersect1d(sets[i], sets[other], assume_unique=True))
            if 100 * shared >= least_percent * (sizes[i] + sizes[other] - shared):
                group[group == group[other]] = group[i]
                near = near[group[near] != group[i]]
    heads: dict[int, int] = {}
    for node, head in zip(ids.tolist(), group.tolist()):
        heads[head] = min(node, heads.get(head, node))
    return [(node, heads[head]) for node, head in zip(ids.tolist(), group.tolist()) if node != heads[head]]


def _link_blocks(shingle_words: int, least_percent: int):
    """Arrow function over one pair of blocks: the star edges among its documents.

    ``whole`` tells that the block is a whole neighbourhood, so that its stars are final.
    """

    def link(key: tuple, table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in text_slices(iter(table.to_batches()), "text"):
            ids += batch["doc_id"].to_pylist()
            sets += shingle_sets(split_words(batch["text"]), shingle_words)
        edges = links_within(np.array(ids, np.int64), sets, least_percent)
        ends = [pa.array([edge[k] for edge in edges], pa.int64()) for k in (0, 1)]
        return pa.table([*ends, pa.array([key[1].as_py() == 1] * len(edges), pa.bool_())], names=["src", "dst", "whole"])

    return link


def _fewest_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: links that join the same documents as the given ones, one for each document at most (union-find)."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            for node in (src, dst):
                above.setdefault(node, node)
            one, other = top(src), top(dst)
            above[max(one, other)] = min(one, other)
    links = [(node, least) for node in above if (least := top(node)) != node]
    yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["src", "dst"])


def _both_ways(edges: DataFrame) -> DataFrame:
    """The components' edges in both directions.

    Near copies share many bands, each with a link of its own. All links of a
    document come to one task, which keeps no more than it needs.
    """
    edges = edges.repartition("src").mapInArrow(_fewest_links, "src long, dst long")
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts of neighbourhood members, once for each pair of blocks that they take part in.

    ``members`` has ``node``, its neighbourhood ``label`` and the set's size. It
    grows with the corpus, so the join with the texts is never a broadcast.
    """
    size = F.sum(8 * F.col("n_shingles") + DOCUMENT_BYTES)
    blocks = members.groupBy("label").agg(F.ceil(size / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.join(blocks, "label").withColumn("own", own)
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.hint("merge"), "node")
    dealt = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return dealt.select("label", "blocks", *pair, F.col("node").alias("doc_id"), "text")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): n_shingles, component_id and kept.

    Documents are linked when their sets of shingles have at least
    ``least_percent`` of their union in common. ``component_id`` is the least
    id reachable through links; ``kept`` marks the document with that id. A
    null text, or one without words, has no shingles and is linked with
    nothing. A text with fewer words than a shingle is one shingle. Rows with
    the same id count as one document; rows without an id stand alone, have a
    null component and are kept. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_print binary, bands array<long>"
    described = written(docs.mapInArrow(_describe(shingle_words), schema), "shingle-sets")
    sets = described.where("set_print is not null and doc_id is not null")
    firsts = written(sets.groupBy("set_print").agg(F.min("doc_id").alias("first")), "distinct-sets")

    keys = sets.join(firsts.select(F.col("first").alias("doc_id"), "set_print"), ["doc_id", "set_print"])
    keys = keys.select(F.col("doc_id").cast("long").alias("node"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("dst"), F.max("node").alias("last")).where("dst < last")
    ties = keys.join(shared, "key").where("node > dst").select(F.col("node").alias("src"), "dst")
    ties = written(_both_ways(ties), "band-ties")
    near = connected_components(ties.select(F.col("src").alias("node")).distinct(), ties)
    sizes = sets.groupBy(F.col("doc_id").cast("long").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    members = written(near.join(sizes, "node"), "neighbourhoods")

    links = _in_blocks(members, docs).groupBy("label", "blocks", "low", "high")
    links = written(links.applyInArrow(_link_blocks(shingle_words, least_percent), "src long, dst long, whole boolean"), "links")
    labels, across = links.where("whole").select(F.col("src").alias("node"), F.col("dst").alias("label")), links.where("not whole")
    if not across.isEmpty():
        across = written(_both_ways(across.select("src", "dst")), "links-across-blocks")
        labels = labels.unionByName(connected_components(across.select(F.col("src").alias("node")).distinct(), across))

    firsts = firsts.join(labels, firsts["first"] == labels["node"], "left")
    firsts = firsts.select("set_print", F.coalesce("label", "first").alias("component_id"))
    out = described.drop("bands").join(firsts, "set_print", "left")
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
