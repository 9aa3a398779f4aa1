"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document has a label in each of several trees: a short sequence of
MinHash values of its five-word shingles. A tree is the sorted order of its
labels, so similar documents, which share long prefixes, stand side by side.
Neighbours with a common prefix are candidates, and only a comparison of full
shingle sets makes a link. Where more documents share a prefix than are
neighbours, all those not yet joined are compared with each other in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merged_components
from .tables import by_ids, stored
from .words import ODD_1, mixed, shingle_sets, word_hashes

WORDS = 5
TREES, DEPTH = 20, 6
#: Values that neighbours must share. Documents with similarity 0.75 do in one of 20 trees
#: with probability 1 - (1 - 0.75**4)**20 = 0.9995.
LEAST_DEPTH = 4
#: Rows before it that a document is compared with, and those in a region of more than DENSE.
REACH, DENSE_REACH, DENSE = 3, 1, 8
#: Nodes and shingles in a block of a crowded region, about. Blocks are compared two at a time.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 20
#: Shingles whose occurrences are counted at a time.
COLUMNS = 4096
LABEL_BYTES = 4 * DEPTH
SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values (rows x TREES * DEPTH) of non-empty sets."""
    n = len(offsets) - 1
    found = np.zeros((n, TREES * DEPTH), ">u4")
    factors = mixed(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(ODD_1)) | np.uint64(1)
    first = 0
    while first < n:  # parts that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 32768, "right")) - 1)
        part, starts = shingles[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
        for i in range(TREES * DEPTH):
            found[first:last, i] = np.minimum.reduceat(part * factors[2 * i] + factors[2 * i + 1], starts) >> np.uint64(32)
        first = last
    return found


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set digest and signature of (doc_id, text) rows."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            shingles, offsets = shingle_sets(*word_hashes(part.column(1), lower=True), WORDS)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            marks = np.concatenate([offsets[:-1][some], offsets[-1:]])
            digests = np.zeros((2, len(part)), np.uint64)
            labels = np.full(len(part), None, object)
            if len(some):
                digests[0, some] = np.add.reduceat(mixed(shingles), marks[:-1])
                digests[1, some] = np.add.reduceat(mixed(shingles ^ np.uint64(ODD_1)), marks[:-1])
                labels[some] = [row.tobytes() for row in signatures(shingles, marks)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.array(labels, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among (tree, label, node) rows in sorted order.

    Also returns the first and last rows of the partition (``b`` null), whose
    neighbours may be in the next one.
    """
    def result(a, b, depth, tree, label) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), b, pa.array(depth, pa.int32()), tree, label], ["a", "b", "depth", "tree", "label"])

    def border(tree, label, node) -> pa.RecordBatch:
        return result(node, pa.nulls(len(node), pa.int64()), np.zeros(len(node), np.int32), pa.array(tree, pa.int32()),
                      pa.array([x.tobytes() for x in label], pa.binary()))

    held = None
    for batch in batches:
        if not len(batch):
            continue
        tree, node = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        label = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, DEPTH)
        fresh = 0
        if held is None:
            yield border(tree[:DENSE], label[:DENSE], node[:DENSE])
        else:
            fresh = len(held[0])
            tree, label, node = (np.concatenate([x, y]) for x, y in zip(held, (tree, label, node)))
        shared = {}
        for back in (*range(1, REACH + 1), DENSE):
            same = (label[back:] == label[:-back]).cumprod(1).sum(1) * (tree[back:] == tree[:-back])
            shared[back] = np.concatenate([np.zeros(min(back, len(tree)), np.int64), same])[:len(tree)]
        dense = shared.pop(DENSE) >= LEAST_DEPTH
        for back, depth in shared.items():
            near = (depth >= LEAST_DEPTH) & (~dense | (back <= DENSE_REACH))
            near[:fresh] = False
            i = np.flatnonzero(near)
            i = i[node[i] != node[i - back]]
            a, b = np.minimum(node[i], node[i - back]), np.maximum(node[i], node[i - back])
            yield result(a, pa.array(b), depth[i], pa.nulls(len(i), pa.int32()), pa.nulls(len(i), pa.binary()))
        held = tree[-DENSE:], label[-DENSE:], node[-DENSE:]
    if held is not None:
        yield border(*held)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of (node, signature) rows that are neighbours in some tree, with their ``weight``."""
    labels = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").selectExpr(
        "tree", f"substring(signature, tree * {LABEL_BYTES} + 1, {LABEL_BYTES}) as label", "node")
    order, kind = ["tree", "label", "node"], "a long, b long, depth int, tree int, label binary"
    found = stored(labels.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, kind), "neighbours")
    # A few rows for each task, however large the input.
    edges = found.where("b is null").select("tree", "label", F.col("a").alias("node")).distinct()
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(neighbours, kind)
    return found.union(across).where("b is not null").groupBy("a", "b").agg(F.sum("depth").alias("weight"))


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full shingle sets of (node, text) rows."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            shingles, offsets = shingle_sets(*word_hashes(part.column(1), lower=True), WORDS)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["node", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent`` of their union."""
    both = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("total"))
    return shared.where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent).select("a", "b")


def apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different components."""
    of = {x: parts.select(F.col("node").alias(x), F.col("component").alias(f"part_{x}")) for x in "ab"}
    return pairs.join(of["a"], "a").join(of["b"], "b").where("part_a <> part_b")


def crowded_regions(sketches: DataFrame) -> DataFrame:
    """``region``, ``node`` and ``n_shingles`` of regions with so many nodes that not all of them were compared."""
    prefix = f"substring(signature, tree * {LABEL_BYTES} + 1, {4 * LEAST_DEPTH})"
    rows = (sketches.select(F.col("doc_id").alias("node"), F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature", "n_shingles")
            .selectExpr(f"xxhash64(tree, {prefix}) as region", "node", "n_shingles"))
    crowded = rows.groupBy("region").count().where(F.col("count") > REACH + 1).select("region")
    return stored(rows.join(crowded, "region").distinct(), "regions")


def hubs(regions: DataFrame, links: DataFrame) -> DataFrame:
    """``region`` and ``hub``, its node with the most links."""
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count().where("count > 1")
    return regions.join(linked, "node").groupBy("region").agg(F.max(F.struct("count", "node"))["node"].alias("hub"))


def overlaps(shingles: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of shingles that each two of ``n`` sets share (n x n)."""
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = counts > 1
    some = shared[column]
    column, rows = (np.cumsum(shared) - 1)[column[some]], rows[some]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    total = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[rows[part], column[part] - first] = 1
        total += holds @ holds.T
    return total


def joined(percent: int):
    """A function over (component, shingles) rows that compares all of them and returns which components are linked."""
    def join(nodes: pa.Table) -> pa.Table:
        part, sets = nodes["component"].to_numpy(), nodes["shingles"].combine_chunks()
        sizes, n = pc.list_value_length(sets).to_numpy(), len(part)
        shared = overlaps(pc.list_flatten(sets).to_numpy(), np.repeat(np.arange(n), sizes), n)
        near = shared * 100 >= (sizes[:, None] + sizes - shared) * percent
        near |= part[:, None] == part
        least = np.arange(n)
        while True:  # every row takes the first row that it reaches
            now = np.where(near, least, n).min(axis=1)
            now = now[now]
            if (now == least).all():
                break
            least = now
        a, b = np.unique(np.stack([part[least], part]), axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return join


def rest_compared(regions: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, from all pairs of nodes in a region that are in two of them.

    A region is cut into blocks, and each two blocks are compared in one task.
    Components that fill a block have blocks of their own, which aren't compared
    with each other. Regions with the same nodes count once.
    """
    placed = regions.join(parts, "node")
    split = (placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                          F.bit_xor(F.xxhash64("node")).alias("nodes"))
             .where("low <> high").groupBy("low", "high", "n", "nodes").agg(F.min("region").alias("region")).select("region"))
    placed = stored(placed.join(split, "region"), "split")
    load = F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)
    owners = placed.groupBy("region", "component").agg(load.alias("load")).selectExpr("*", "load >= 1 as alone", "if(load >= 1, component, 0) as owner")
    place = ["region", "alone", "owner"]
    counts = stored(owners.groupBy(place).agg(F.ceil(F.sum("load")).alias("n_blocks")), "blocks")

    blocks = counts.select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("nth")).withColumn("block", F.xxhash64(*place, "nth"))
    x, y = blocks.alias("x"), blocks.alias("y")
    two = x.join(y, F.expr("x.region = y.region and x.block <= y.block and not (x.alone and y.alone and x.owner = y.owner)"))
    two = two.select(F.xxhash64("x.block", "y.block").alias("pair"), F.explode(F.array_distinct(F.array("x.block", "y.block"))).alias("block"))

    alone = owners.where("alone").select("region", "component", "alone", "owner")
    members = (placed.join(alone, ["region", "component"], "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
               .withColumn("owner", F.coalesce("owner", F.lit(0).cast("long"))).join(counts, place)
               .withColumn("nth", F.expr("pmod(xxhash64(node), n_blocks)")).select("node", "component", F.xxhash64(*place, "nth").alias("block")))
    rows = members.join(two, "block").join(sets, "node").select("pair", "component", "shingles")
    return rows.groupBy("pair").applyInArrow(joined(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when their sets of distinct five-word shingles (A-Z
    folded; a shorter text is one shingle) overlap by ``percent`` of the union,
    and a component is what links reach. Its smallest id stays. A null or blank
    text has no shingles and no links. Rows that repeat an id count as one
    document with the links of all; a row without an id stays on its own.
    Other columns aren't read.

    Equal sets are first reduced to one node. Then each node's best candidate
    is compared, and after that every candidate pair that is still in two
    components, so copies of one text cost one comparison each and not one per
    pair. Where a region is crowded, a node has only few of the others as neighbours.
    So the node with the most links there, often the text that the others are variants
    of, is compared with all of them, and then every two nodes that are still in
    different components.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(rows.mapInArrow(sketched, SKETCHES), "sketches")
    nodes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
             .agg(F.min(F.struct("doc_id", "signature")).alias("first")).select("set_a", "set_b", "first.*").withColumnRenamed("doc_id", "node"))
    pairs = stored(candidates(nodes), "pairs")
    texts = by_ids(rows, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "left_semi")
    sets = stored(texts.mapInArrow(set_rows, "node long, shingles array<long>").groupBy("node")
                  .agg(F.first("shingles").alias("shingles")), "sets")

    each = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"), "weight")
    best = each.groupBy("e.node").agg(F.max(F.struct("weight", -F.col("e.other"))).alias("best"))
    other = -F.col("best.col2")
    first = best.select(F.least("node", other).alias("a"), F.greatest("node", other).alias("b")).distinct()
    links = stored(confirmed(first, sets, percent), "links")
    parts = stored(sets.select("node").join(connected_components(links), "node", "left")
                   .select("node", F.coalesce("component", "node").alias("component")), "parts")
    more = stored(confirmed(apart(pairs, parts).join(first, ["a", "b"], "left_anti"), sets, percent), "links")
    parts = merged_components(parts, more)

    regions = crowded_regions(by_ids(sketches.select("doc_id", "signature", "n_shingles"), sets.select(F.col("node").alias("doc_id")), "left_semi"))
    ends = regions.join(hubs(regions, links.union(more)), "region").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    parts = merged_components(parts, confirmed(apart(ends.distinct(), parts), sets, percent))
    parts = merged_components(parts, rest_compared(regions, parts, sets, percent))

    found = nodes.select("set_a", "set_b", "node").join(parts, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.drop("signature").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
