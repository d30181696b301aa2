"""Stream sources and exactly-once batch outputs shared by the streaming jobs.

Outputs are written from `foreachBatch` with the micro-batch id as a column. A batch
that is re-run after a failure writes the same rows again (same offsets, same state
version), so readers resolve each key from the newest batch and drop repeats; that
makes the append-only output exactly-once in effect without deleting anything.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, table_path

BATCH = "batch_id"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parking table or feed read as a stream with its fixed schema.

    A table stored as a folder of files is read as that folder; a table stored as one
    file is read from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def tagged_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], base: str):
    """A foreachBatch function that appends each named output of a micro-batch, tagged with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in outputs.items():
                make(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(
                    posixpath.join(base, name))
        finally:
            batch.unpersist()
    return write


def run_available(stream: DataFrame, write, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, from the checkpoint, then stop."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its newest batch (repeats of a re-run batch are identical)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r", BATCH)


def read_output(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    path = posixpath.join(base, name)
    return spark.read.schema(schema).parquet(path)
