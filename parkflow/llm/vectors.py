"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again by random directions, until a leaf is expected to hold
LEAF vectors. A vector close to a split goes to both sides, and many trees make up for neighbours that
one tree parts. Vectors are compared within leaves, and links join into groups. Any two linked vectors
are then in one group, so comparing within groups counts every vector's links. Large leaves and groups
are compared block by block, each pair of blocks a piece of work of its own; no pair of vectors becomes a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import keep, linked_groups, read_table, rows_of

MIN_COSINE = 0.9
TREES = 16
LEAF = 400
#: Vectors have length 1 and directions length sqrt(dimensions), so projections have a deviation of about 1.
SPILL = 0.1
BLOCK = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def leaves(unit: np.ndarray, centre: np.ndarray, tree: int, depth: int, spill: float = SPILL) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf of a tree that the vectors fall into.

    Each node's direction has random signs that follow from the tree and the node, so that a tree needs no
    storage, however deep it is.
    """
    row, node = np.arange(len(unit)), np.ones(len(unit), np.uint64)
    dims = np.arange(unit.shape[1], dtype=np.uint64)
    for _ in range(depth):
        nodes, which = np.unique(node, return_inverse=True)
        signs = np.where(_mix(_mix(nodes + np.uint64(tree << 48))[:, None] + dims) >> np.uint64(63), 1.0, -1.0)
        side = np.einsum("ij,ij->i", unit[row] - centre, signs[which])
        left, right = side < spill, side > -spill
        row = np.concatenate([row[left], row[right]])
        node = np.concatenate([node[left] * np.uint64(2), node[right] * np.uint64(2) + np.uint64(1)])
    return row, node.view(np.int64)


def _close(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    return x @ y.T >= cosine


def _spanning(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same rows as the symmetric matrix `linked` does, fewer than there are rows."""
    out, todo = [], linked.sum(axis=1) > 1
    while todo.any():
        root = int(todo.argmax())
        seen = edge = linked[root]
        while edge.any():
            more = linked[edge].any(axis=0) & ~seen
            seen, edge = seen | more, more
        todo = todo & ~seen
        out += [(int(ids[root]), int(i)) for i in ids[seen] if i != ids[root]]
    return out


def _pairs_of_blocks(rows: DataFrame, group: list[str], block: int) -> DataFrame:
    """`rows` (group columns, id, copies, unit) once for every pair of blocks that a row's block is in."""
    sizes = keep(rows.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1"), "vector_group_sizes")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (rows.join(sizes, group).withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n", "blocks", "other"))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """`vectors` (vec_id, embedding) with `unit`, the vector at length 1 in doubles.

    It is null for a vector that is null or zero, has null or non-finite components, or has no vec_id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 5000):
            units = []
            for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                x = np.array(vector if vector else [np.nan], np.float64)
                top = np.abs(x).max()
                x = x / top if np.isfinite(top) and top > 0 else x * np.nan
                units.append(None if key is None or np.isnan(x).any() else x / np.sqrt(x @ x))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, unit array<double>")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Links between all `vectors` (vec_id, embedding) with a cosine of `cosine` or more, and the groups they form.

    Returns per row vec_id, n_links (other vectors linked directly), component_id (smallest vec_id that
    links lead to, itself included) and kept (whether it is that one). Equal vectors are compared once.
    Vectors that are null, zero or hold null or non-finite components link with nothing, like vectors of
    another dimension; a vector without vec_id stays alone, with a null component_id, and is not kept.
    """
    units = keep(unit_vectors(vectors), "unit_vectors")
    distinct = keep(units.filter("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    sizes = distinct.groupBy(F.size("unit").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").limit(64).collect()
    links = distinct.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    for dims, n in sizes:  # as a rule there is one
        same = distinct.filter(F.size("unit") == dims)
        centre = np.array(same.select([F.avg(F.col("unit")[i]) for i in range(dims)]).first())
        links = links.unionByName(_leaf_links(same, centre, max(0, math.ceil(math.log2(n / leaf))), cosine, trees))
    groups = keep(linked_groups(links), "vector_groups")
    members = distinct.join(groups.withColumnRenamed("node", "id"), "id")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, same = _two_blocks(rows)
        near = _close(np.stack(a.unit), np.stack(b.unit), cosine)
        if same:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": a.id.to_numpy(), "links": near @ a.copies.to_numpy()})
        return pd.DataFrame({"id": np.concatenate([a.id, b.id]), "links": np.concatenate([near @ b.copies.to_numpy(), a.copies.to_numpy() @ near])})

    counted = (_pairs_of_blocks(members, ["root"], BLOCK).groupBy("root", "low", "high").applyInPandas(count, "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))
    found = distinct.join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = keep(found.select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id")), "vector_links")
    alone = units.filter("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = units.join(found, "unit").select("vec_id", "n_links", "component_id").unionByName(alone)
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _two_blocks(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    low, high = rows.low.iloc[0], rows.high.iloc[0]
    return rows[rows.own == low], rows[rows.own == high], low == high


def _leaf_links(vectors: DataFrame, centre: np.ndarray, depth: int, cosine: float, trees: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 5000):
            unit = np.array(batch.column("unit").flatten().to_numpy(zero_copy_only=False)).reshape(batch.num_rows, -1)
            for tree in range(trees):
                row, leaf = leaves(unit, centre, tree, depth)
                picked = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), tree, np.int32)), pa.array(leaf), *picked.columns], ["tree", "leaf", "unit", "id", "copies"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, same = _two_blocks(rows)
        both = a if same else pd.concat([a, b])
        unit = np.stack(both.unit)
        return pd.DataFrame(_spanning(_close(unit, unit, cosine), both.id.to_numpy()), columns=["a", "b"]).astype("int64")

    placed = vectors.select("unit", "id", "copies").mapInArrow(place, "tree int, leaf long, unit array<double>, id long, copies long")
    placed = keep(placed, "vector_leaves")
    return _pairs_of_blocks(placed, ["tree", "leaf"], BLOCK).groupBy("tree", "leaf", "low", "high").applyInPandas(compare, "a long, b long")


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
