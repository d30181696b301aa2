"""Writing snapshots, quarantines and exports to fresh locations.

A job never overwrites a path that it (or any plan) may still read: each run
writes under a new folder beneath an output root. The root is, in order: the
caller's argument, the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
or the warehouse folder (`spark.sql.warehouse.dir`). Reading the written folder
back also cuts the lineage of long plans, so a lost executor recomputes from the
files rather than from the raw inputs.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder jobs write to, as described in the module docstring."""
    if root:
        return root
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local[") and (warehouse.startswith("file:") or "://" not in warehouse):
        raise ValueError(f"executors don't share {warehouse}: set spark.checkpoint.dir to a folder that they all reach, or pass an output folder")
    return warehouse


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A folder that does not exist yet, for one run's output called `name`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(output_root(spark, root).rstrip("/"), "parkflow", name, f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a new Parquet snapshot at `path` (which must be new)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot and return a DataFrame over the written files (lineage cut)."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Quotes are doubled, white space stays, and NULL is \\N, so that it differs from empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv_quoted(df: DataFrame, path: str) -> str:
    """Write a CSV with a header row and every field quoted; `read_csv_quoted` gives the same values back."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, quoteAll=True).csv(path)
    return path


def read_csv_quoted(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what `write_csv_quoted` wrote, line breaks inside fields included."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one text line per row from a string column."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


def write_listing(spark: SparkSession, path: str, locations: list[str]) -> str:
    """Record a snapshot made of several Parquet locations (an append adds a location, it copies nothing)."""
    spark.createDataFrame([(loc,) for loc in locations], "location string").coalesce(1).write.mode(
        "errorifexists").text(path)
    return path


def read_listing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a snapshot recorded by `write_listing`: the union of its locations, with the table's schema.

    The listing holds one line per location, a handful at most, so reading it on the driver is bounded.
    """
    locations = [r.value for r in spark.read.text(path).collect()]
    return spark.read.schema(schema).parquet(*locations)


def apply_updates(table: DataFrame, updates: DataFrame, key: str, changes: dict) -> DataFrame:
    """`table` with the rows that `updates` names by `key` changed; other rows as they were.

    `changes` maps a column of `table` to its new value, a Column over the columns of `updates`
    (which must not share names with `table` apart from the key) or a plain literal.
    """
    joined = table.join(updates.withColumn("__updated", F.lit(True)), key, "left")
    out = []
    for c in table.columns:
        if c in changes:
            new = changes[c] if hasattr(changes[c], "alias") else F.lit(changes[c])
            out.append(F.when(F.col("__updated"), new).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
