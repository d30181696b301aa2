"""Fixed schemas of the parking tables and readers that apply them.

Every table is read with its declared schema, never inferred, so a missing
column becomes a typed NULL and a type drift fails loudly at the scan. Only the
columns an operator selects are read: Parquet pruning and filter pushdown do the
rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

TS = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "gate_tickets": (
        f"id bigint, ticket_no string, plate string, entry_ts {TS}, exit_ts {TS}, entry_gate string, "
        f"exit_gate string, vehicle_type string, fee decimal(10,2), operator string, status string, "
        f"created_at {TS}, image_path string, confidence_score decimal(5,2), weather_condition string, "
        "entry_method string, device_info map<string,string>, visit_count int, is_regular boolean"
    ),
    "offline_tickets": (
        "id bigint, NoTicket string, PlatNo string, DateMasuk string, DateKeluar string, GateMasuk string, "
        "GateKeluar string, JenisKendaraan string, Biaya decimal(10,2), Operator string, Status string, "
        "visit_count int, confidence_score decimal(5,2), vehicle_type string, weather_condition string, "
        "entry_method string, device_info string, entry_gate string, image_path string, is_regular int"
    ),
    "entry_requests": f"event_id bigint, ts {TS}, payload string",
    "exit_requests": f"event_id bigint, ts {TS}, payload string",
    "desk_requests": f"request_id bigint, ts {TS}, operator_id bigint, action string, payload string",
    "parking_sessions": (
        f"id bigint, vehicle_id bigint, spot_id bigint, entry_ts {TS}, exit_ts {TS}, fee decimal(10,2), "
        f"is_active boolean, created_at {TS}, created_by bigint, checked_out_by bigint, shift_id bigint"
    ),
    "vehicles": f"id bigint, plate string, vehicle_type string, owner_name string, owner_contact string, created_at {TS}",
    "parking_spots": f"id bigint, spot_number string, spot_type string, status string, floor int, created_at {TS}",
    "shifts": (
        f"id bigint, operator_id bigint, start_ts {TS}, end_ts {TS}, notes string, is_active boolean, "
        "total_vehicles int, total_revenue decimal(10,2)"
    ),
    "operators": "id bigint, username string, first_name string, last_name string, email string",
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data root: <root>/<name>.parquet (a file or a folder of files)."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parking table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per id. Rows sharing an id are whole copies left by re-synchronisation, so any one is it.

    Because the copies are whole rows, a row-level `distinct` is the same as keeping one row per
    id, and it runs as a hash aggregate (map-side de-duplication, then one shuffle) where a
    keep-first-per-key runs as a sort aggregate. Map columns cannot be compared, so a projection
    that keeps one falls back to keeping the first row per id, as do streams. Filter and project before calling
    this: the shuffle should move only the rows and columns the caller keeps.
    """
    if df.isStreaming or any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        # Streams keep de-duplication state per key: the id alone is the smallest state key.
        return df.dropDuplicates([key])
    return df.distinct()


class Tables:
    """Lazy access to the tables under one data root, by attribute or name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)




def scan_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet", options: dict | None = None,
               jdbc_bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Read table `name` from files (parquet, json, csv, orc) or a relational database (jdbc).

    Files are read with the table's fixed schema. A JDBC read takes `options` with at least
    `url` and `dbtable`; with `jdbc_bounds` = (lower id, upper id, partitions) it is split into
    that many parallel range queries on the id column. Database types are then cast to the
    fixed schema, and columns the database lacks become typed NULLs.
    """
    options = dict(options or {})
    if fmt != "jdbc":
        reader = spark.read.schema(SCHEMAS[name]).format(fmt)
        if fmt == "csv":
            options.setdefault("header", "true")
        return reader.options(**options).load(location)
    reader = spark.read.format("jdbc").options(**options)
    if jdbc_bounds is not None:
        lower, upper, parts = jdbc_bounds
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(parts)))
    return conform(reader.load(), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of `df` cast to table `name`'s fixed schema, matched case-insensitively; absent ones as typed NULLs."""
    by_lower = {c.lower(): c for c in df.columns}
    target = StructType.fromDDL(SCHEMAS[name])
    return df.select(*[
        (F.col(by_lower[f.name.lower()]).cast(f.dataType) if f.name.lower() in by_lower
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in target.fields])
