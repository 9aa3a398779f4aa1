"""Near-duplicate vectors: learned binary codes find candidates, the vectors themselves decide.

Iterative quantisation learns rotations of the principal components after which
the signs of the components are a balanced binary code, so vectors with a small
angle between them differ in few bits. Codes are cut into blocks, and each block
indexes one Hamming table: close vectors have the same value in at least one of
the tables. How often bits flip at the threshold is measured on the sample, and
there are as many tables as it takes to miss one pair in a thousand at most.

Vectors that share a table entry are compared in double precision. What they
link are components, and as linked vectors are always in one component, all
pairs within components are then compared to count every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import stored
from .words import ODD_1, mixed

#: Rows of a group that are compared with each other at once. Larger groups are cut into parts of this size.
PART = 1024
#: Small groups are compared together, this many rows at a time.
TILE = 256
#: Numbers in the sample that rotations are learned from, and the most rows in it.
SAMPLE_VALUES, SAMPLE_ROWS = 1 << 21, 20_000
ROUNDS = 30
MISSED = 0.001


def rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Projection (dimensions x bits) whose signs are the code, learned by iterative quantisation.

    The sample isn't centred: angles, and with them the share of bits that flip,
    are measured from the origin.
    """
    bits = min(sample.shape[1], 64)
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    flat = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def turned(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors, each turned in a random direction until its cosine with the old one is ``cosine``."""
    side = np.random.default_rng(1).standard_normal(vectors.shape)
    side -= (side * vectors).sum(1, keepdims=True) * vectors
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(max(0.0, 1 - cosine * cosine)) * side


class HammingTables:
    """Learned codes cut into blocks of ``width`` bits, one table per block."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float):
        # About as many values as there are rows, so a table entry holds few vectors that aren't alike.
        self.width = max(1, min(math.ceil(math.log2(rows + 1)) + 1, 30, sample.shape[1]))
        tried = np.resize(sample, (max(len(sample), 2000), sample.shape[1]))
        near = turned(tried, cosine)
        self.rotations: list[np.ndarray] = []
        missed, self.tables = 1.0, 0
        while missed > MISSED and len(self.rotations) < 64:
            found = rotation(sample, len(self.rotations))
            self.rotations.append(found)
            flips = (tried @ found > 0) != (near @ found > 0)
            for block in range(flips.shape[1] // self.width):
                missed *= flips[:, block * self.width:(block + 1) * self.width].any(1).mean()
                self.tables += 1

    def entries(self, vectors: np.ndarray) -> np.ndarray:
        """Value of every row in every table (rows x tables)."""
        found = []
        for turn in self.rotations:
            code = vectors @ turn > 0
            for block in range(code.shape[1] // self.width):
                found.append(code[:, block * self.width:(block + 1) * self.width] @ (1 << np.arange(self.width, dtype=np.int64)))
        return np.stack(found, 1)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix: short ones are filled up with zeros, null numbers are NaN."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of (vec_id, label, vector) rows scaled to length 1; those that can't be linked become empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
        width = int(sizes.max(initial=0))
        rows = matrix(batch.column(2), width)
        sound = np.isfinite(rows).all(1) & (rows != 0).any(1) & batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        sizes = np.where(sound, sizes, 0)
        rows = np.where(sound[:, None], rows, 1)
        rows /= np.abs(rows).max(1, initial=0, keepdims=True)  # squares then neither overflow nor vanish
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(rows[np.arange(width) < sizes[:, None]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["vec_id", "label", "unit"])


def table_entries(nodes: DataFrame, tables: HammingTables) -> DataFrame:
    """``bucket`` and ``node``: one row per table for (node, kind, unit) rows. Only rows of one kind share buckets."""
    salts = mixed(np.arange(1, tables.tables + 1, dtype=np.uint64) * np.uint64(ODD_1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kind = batch.column(1).to_numpy().view(np.uint64)
                found = tables.entries(matrix(batch.column(2), len(tables.rotations[0]))).astype(np.uint64)
                buckets = mixed(mixed(found + salts) ^ kind[:, None])
                node = np.repeat(batch.column(0).to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(buckets.reshape(-1).view(np.int64)), pa.array(node)], ["bucket", "node"])
    return nodes.select("node", "kind", "unit").mapInArrow(place, "bucket long, node long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, handed on so that no group of equal values is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes) or (held and held[-1].column(0)[-1].as_py() != keys[0]):
            cut = int(changes[-1]) + 1 if len(changes) else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_rows(cosine: float, width: int, result):
    """A function over (pair, across, part, node, copies, unit) rows, sorted by pair, that compares all rows of each pair.

    Where ``across`` is true, only rows of different parts are compared.
    ``result(near, node, copies)`` turns the matrix of close rows into two columns.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            pair, across, part, node, copies = (rows.column(i).to_numpy() for i in range(5))
            units = matrix(rows.column(5).combine_chunks(), width)
            ends = np.append(np.flatnonzero(pair[1:] != pair[:-1]) + 1, len(pair))
            first = 0
            while first < len(pair):
                last = int(ends[max(np.searchsorted(ends, first + TILE, "right") - 1, np.searchsorted(ends, first, "right"))])
                tile = slice(first, last)
                near = units[tile] @ units[tile].T >= cosine
                near &= (pair[tile, None] == pair[tile]) & (~across[tile] | (part[tile, None] != part[tile]))
                np.fill_diagonal(near, False)
                a, b = result(near, node[tile], copies[tile])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                first = last
    return compare


def joined_rows(near: np.ndarray, node: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to join all rows that ``near`` joins: every row with the first one it reaches."""
    least = np.arange(len(node))
    while True:
        now = np.minimum(np.where(near, least, len(node)).min(1), least)
        now = now[now]
        if (now == least).all():
            break
        least = now
    some = least != np.arange(len(node))
    return node[some], node[least[some]]


def link_counts(near: np.ndarray, node: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row with the number of vectors it is linked with."""
    return node, (near @ copies.astype(float)).astype(np.int64)


def compared(groups: DataFrame, nodes: DataFrame, cosine: float, width: int, result) -> DataFrame:
    """Compare all nodes of every group: ``groups`` has (bucket, node) rows, ``nodes`` the unit vectors.

    Groups of more than PART nodes are cut into parts, and each two parts meet in a task of their own.
    """
    sizes = groups.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").selectExpr("bucket", f"ceil(n / {PART}) as parts")
    rows = groups.join(sizes, "bucket").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    rows = rows.select("node", "bucket", "part", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
    rows = rows.select("node", "part", (F.col("part") != F.col("other")).alias("across"),
                       F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("pair"))
    rows = rows.join(nodes, "node").select("pair", "across", "part", "node", "copies", "unit")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(near_rows(cosine, width, result), "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``cosine``. ``n_links`` counts the vectors a row is linked with
    directly, a component is what links reach, and its smallest id stays.
    Vectors that are null, empty, zero or hold a null or non-finite number, and
    rows without a label, have no links; vectors of different lengths have none
    with each other. Rows that repeat an id are vectors of their own. A row
    without an id can be linked and always stays. Other columns aren't read.

    Equal vectors are one node with a number of copies, so a vector that makes
    up a third of the table costs as much as any other.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("vec_id"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
                           F.col(vector).cast("array<double>").alias("v"))
            .mapInArrow(unit_vectors, "vec_id long, label long, unit array<double>"))
    kind = F.xxhash64("label", F.size("unit"))
    rows = stored(rows.select("vec_id", "unit", kind.alias("kind"), F.xxhash64("unit", "label").alias("h1"), F.xxhash64("label", "unit").alias("h2")), "vectors")
    nodes = (rows.where("size(unit) > 0").groupBy("h1", "h2")
             .agg(F.first("kind").alias("kind"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    n, width = nodes.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    size = max(1, min(SAMPLE_ROWS, SAMPLE_VALUES // width))
    sample = nodes.select("unit").orderBy(F.xxhash64("h1", "h2")).limit(size).toArrow().column(0).combine_chunks()
    entries = stored(table_entries(nodes, HammingTables(matrix(sample, width), n, cosine)), "entries")
    links = stored(compared(entries, nodes, cosine, width, joined_rows).distinct(), "links")
    parts = stored(connected_components(links), "parts")
    counts = (compared(parts.select(F.col("component").alias("bucket"), "node"), nodes, cosine, width, link_counts)
              .groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("others")))
    least = parts.join(nodes, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = (nodes.select("node", "h1", "h2", "copies", "least_id").join(parts, "node", "left").join(least, "component", "left").join(counts, "node", "left")
              .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least_id").alias("component_id")))
    return (rows.select("vec_id", F.when(F.size("unit") > 0, F.col("h1")).alias("h1"), "h2").join(result, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
