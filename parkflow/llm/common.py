"""Helpers that the corpus operators share: table access, tables kept between steps, words, and linked groups."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.sources.snapshots import new_location, write_and_reload

#: A-Z to a-z for bytes; `bytes.lower` changes nothing else, so UTF-8 sequences stay whole.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder) of a data folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs its
    tasks and not the whole lineage.
    """
    return write_and_reload(df, new_location(df.sparkSession, name))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a text column, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary() if column.type == pa.large_string() else pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space; `bytes.split` splits at exactly \\x20 and \\x09-\\x0D."""
    return text.lower().split()


def linked_groups(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Groups of nodes joined by `links` (columns a, b): one row (node, root) per node, root the group's smallest node.

    Alternates the large-star and small-star steps: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows, until all groups are stars. Each step is a grouped
    minimum and a join on written tables, so Spark can split the join of a node with very many links.
    Links of a node with itself and null nodes are ignored. An empty table gives an empty result.
    Raises RuntimeError if the groups have not settled after `max_rounds`, which grows only with the
    logarithm of the longest chain.
    """
    edges = keep(links.filter("a <> b").select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("m")).distinct(), "links")
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("m").alias("n"), F.col("n").alias("m")))
        least = keep(both.groupBy("n").agg(F.min("m").alias("least")).withColumn("least", F.least("n", "least")), "links_least")
        large = keep(both.filter("m > n").join(least, "n").select(F.col("m").alias("n"), F.col("least").alias("m")).distinct(), "links_large")
        least = keep(large.groupBy("n").agg(F.min("m").alias("least")), "links_least")
        small = large.join(least, "n").select(F.when(F.col("m") == F.col("least"), F.col("n")).otherwise(F.col("m")).alias("n"),
                                              F.col("least").alias("m"))
        edges = keep(small.unionByName(least.select("n", F.col("least").alias("m"))).distinct(), "links")
        # Stars: no root has a smaller neighbour of its own, and so no node has two.
        if edges.join(edges.select(F.col("n").alias("m")).distinct(), "m", "left_semi").isEmpty():
            roots = edges.select(F.col("m").alias("node"), F.col("m").alias("root")).distinct()
            return edges.select(F.col("n").alias("node"), F.col("m").alias("root")).unionByName(roots)
    raise RuntimeError(f"groups have not settled after {max_rounds} rounds")


class MadeByWorkers:
    """A broadcast of this brings `make(*parts)` to the tasks. Each Python worker makes it once, and drops it when its tasks no longer need it."""

    def __init__(self, make: Callable, *parts: object):
        self._make, self._parts = make, parts

    def __reduce__(self) -> tuple[Callable, tuple]:
        return self._make, self._parts


def rows_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `size` rows, to bound what a task holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)
