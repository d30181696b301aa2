"""Spot occupancy: per-floor availability, utilisation over a date range, and spot status boards.

Spots are a dimension; session statistics are first reduced to one row per spot
with partial aggregates, so the join back to spots moves one row per spot however
many sessions a spot has had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import as_date, hours_of, micros_between
from ..sources.tables import Tables
from .sessions import _between_days, _vehicles
from .tickets import count_if


def _availability_columns():
    total = F.count(F.lit(1)).alias("total")
    available = count_if(F.col("status") == "AVAILABLE").alias("available")
    return total, available


def _pct_2(occupied, total):
    """round(100 * occupied / total, 2) with ties away from zero, 0 when total is 0, as a double."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.round(occupied.cast("decimal(20,0)") * 100 / total, 2).cast("double"))


def floor_occupancy(spots: DataFrame) -> DataFrame:
    """Per floor: spots, available, occupied (any status but AVAILABLE), truncated percentage in use."""
    g = spots.groupBy("floor").agg(*_availability_columns())
    occupied = F.col("total") - F.col("available")
    pct = F.floor(occupied.cast("double") / F.col("total").cast("double") * F.lit(100.0)).cast("int")
    return g.select("floor", "total", "available", occupied.alias("occupied"), pct.alias("pct")).orderBy("floor")


def vehicle_type_distribution(vehicles: DataFrame) -> DataFrame:
    """Registered vehicles per stored type, ordered by type."""
    return vehicles.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("vehicles")).orderBy("vehicle_type")


def _per_floor_and_overall(rows: DataFrame, columns: list[Column]) -> DataFrame:
    """`columns` for each floor, and overall with floor NULL; the overall row is there even without any rows."""
    overall = rows.agg(*columns).withColumn("floor", F.lit(None).cast("int"))
    return rows.groupBy("floor").agg(*columns).unionByName(overall).fillna(0, ["total", "available"])


def availability_summary(spots: DataFrame) -> DataFrame:
    """Per floor and overall (floor NULL): total, available, occupied and the occupied percentage to 2 places."""
    g = _per_floor_and_overall(spots, _availability_columns())
    occupied = F.col("total") - F.col("available")
    return g.select(F.col("floor").cast("int").alias("floor"),
                    "total", "available", occupied.alias("occupied"), _pct_2(occupied, F.col("total")).alias("pct"))


def spot_utilization(spots: DataFrame, sessions: DataFrame, date_from="2025-03-18", date_to="2025-03-24",
                     floor: int | None = None, spot_type: str | None = None) -> DataFrame:
    """Per floor and overall: availability, sessions in the date range, mean closed stay, and turnover."""
    days = (as_date(date_to) - as_date(date_from)).days + 1
    p = spots.select(F.col("id").alias("spot_id"), "floor", "spot_type", "status")
    if floor is not None:
        p = p.filter(F.col("floor") == floor)
    if spot_type is not None:
        p = p.filter(F.col("spot_type") == spot_type)
    closed = F.col("exit_ts").isNotNull()
    per_spot = (sessions.filter(_between_days("entry_ts", date_from, date_to))
                .groupBy("spot_id").agg(
                    F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(closed, hours_of(micros_between("entry_ts", "exit_ts")))).alias("h"),
                    count_if(closed).alias("c")))
    j = p.join(per_spot, "spot_id", "left")
    g = _per_floor_and_overall(j, [
        *_availability_columns(),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sessions"),
        F.sum("h").alias("__h"), F.coalesce(F.sum("c"), F.lit(0)).alias("__c")])
    occupied = F.col("total") - F.col("available")
    return g.select(
        F.col("floor").cast("int").alias("floor"),
        "total", "available", occupied.alias("occupied"), _pct_2(occupied, F.col("total")).alias("pct"),
        "sessions",
        F.when(F.col("__c") > 0, F.col("__h") / F.col("__c")).alias("avg_hours"),
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            F.col("sessions").cast("double") / F.col("total").cast("double") / F.lit(float(days))).alias("turnover"),
    )


def spot_availability(spots: DataFrame, sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every spot with its stored status and, when in use, its newest open session's plate and entry time."""
    open_s = sessions.filter(F.col("exit_ts").isNull() & F.col("is_active"))
    per_spot = open_s.groupBy("spot_id").agg(
        F.max(F.struct("entry_ts", "id", "vehicle_id")).alias("m"), F.count(F.lit(1)).alias("open_sessions"))
    per_spot = per_spot.select("spot_id", F.col("m.id").alias("session_id"), F.col("m.entry_ts").alias("entry_ts"),
                               F.col("m.vehicle_id").alias("vehicle_id"), "open_sessions")
    per_spot = per_spot.join(_vehicles(vehicles, "plate"), "vehicle_id", "left")
    j = spots.select(F.col("id").alias("spot_id"), "spot_number", "floor", "status").join(per_spot, "spot_id", "left")
    return j.select("spot_id", "spot_number", "floor", "status", "session_id", "plate", "entry_ts",
                    F.coalesce("open_sessions", F.lit(0)).cast("long").alias("open_sessions"))


def run_floor_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return floor_occupancy(Tables(spark, root).parking_spots)


def run_vehicle_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_type_distribution(Tables(spark, root).vehicles)


def run_availability_summary(spark: SparkSession, root: str) -> DataFrame:
    return availability_summary(Tables(spark, root).parking_spots)


def run_spot_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spot_utilization(t.parking_spots, t.parking_sessions)


def run_spot_availability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spot_availability(t.parking_spots, t.parking_sessions, t.vehicles)
