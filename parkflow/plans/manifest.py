"""Writing a job's sections and describing them in a manifest DataFrame."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..sources import snapshots


def write_sections(spark: SparkSession, base: str, sections: dict[str, DataFrame]) -> DataFrame:
    """Write each section as Parquet under `base` and return (section, rows, location) rows.

    Row counts are read back from the written files (a metadata-light count), not
    recomputed from the plans.
    """
    out = []
    for name, df in sections.items():
        path = posixpath.join(base, name)
        snapshots.write_parquet(df, path)
        out.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(out, "section string, rows bigint, location string")
