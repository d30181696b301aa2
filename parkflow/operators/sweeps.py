"""How many stays overlap: sweeps over the begins and ends of intervals.

A running count over all events in time order would need one task. Counts run within time buckets
instead; each bucket is summed up by its total and its greatest running count, and the counts carried
into the buckets come from those sums alone. The same split keeps a key with very many intervals parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Tables, once_per_id

FOREVER = "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'"


def begins_and_ends(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """+1 at each `entry_ts` and -1 at each `exit_ts` that is not null."""
    begins = intervals.select(*keys, F.col("entry_ts").alias("ts"), F.lit(1).alias("change"))
    return begins.unionByName(intervals.filter(F.col("exit_ts").isNotNull()).select(*keys, F.col("exit_ts").alias("ts"), F.lit(-1).alias("change")))


def running_peaks(events: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Per key and time bucket the greatest count `peak`, when it is first reached (`peak_ts`), and the count at the end (`after`).

    `events` has the keys, ts and change; changes at the same instant take effect together. A count is looked at where events are.
    """
    instants = events.groupBy(*keys, "ts").agg(F.sum("change").alias("change")).withColumn("bucket", F.date_trunc(bucket, "ts").cast("timestamp_ntz"))
    within = Window.partitionBy(*keys, "bucket").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = instants.withColumn("count", F.sum("change").over(within))
    sooner = F.timestamp_diff("MICROSECOND", F.col("ts"), F.expr(FOREVER))
    sums = counted.groupBy(*keys, "bucket").agg(F.sum("change").alias("total"), F.max(F.struct("count", sooner.alias("sooner"), "ts")).alias("top"))
    # One row per key and bucket.
    earlier = F.coalesce(F.sum("total").over(Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return sums.withColumn("before", earlier).select(
        *keys, "bucket", (F.col("before") + F.col("top.count")).alias("peak"), F.col("top.ts").alias("peak_ts"), (F.col("before") + F.col("total")).alias("after"))


def _occupying(rows: DataFrame) -> Column:
    return rows["exit_ts"].isNull() | (rows["exit_ts"] > rows["entry_ts"])


def daily_peak_occupancy(tickets: DataFrame) -> DataFrame:
    """Per day with an entry or exit: the most vehicles inside at once, when that was first so, and how many stayed overnight.

    A vehicle is inside from its entry up to, but not including, its exit; vehicles from earlier days count.
    """
    t = once_per_id(tickets.select("id", "entry_ts", "exit_ts"))
    days = t.select(F.explode(F.array("entry_ts", "exit_ts")).alias("ts")).filter(F.col("ts").isNotNull()).select(F.to_date("ts").alias("day")).distinct()
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("ts"), F.lit(0).alias("change"))  # what is inside when the day begins
    hours = running_peaks(begins_and_ends(t.filter(_occupying(t)), []).unionByName(midnights), [], "hour")
    first = F.max(F.struct("peak", F.timestamp_diff("MICROSECOND", F.col("peak_ts"), F.expr(FOREVER)).alias("sooner"), "peak_ts")).alias("top")
    return hours.groupBy(F.to_date("bucket").alias("day")).agg(first, F.max_by("after", "bucket").alias("overnight")).select(
        "day", "top.peak", "top.peak_ts", "overnight")


def double_booked_spots(sessions: DataFrame, spots: DataFrame) -> DataFrame:
    """Spots on which a session began while an earlier one still held the spot.

    Returns how many sessions the spot had, how many began that way, the most that held it at once, and when it first happened.
    """
    s = sessions.select("id", "spot_id", "entry_ts", "exit_ts")
    s = s.filter(_occupying(s)).withColumn("until", F.coalesce("exit_ts", F.expr(FOREVER))).withColumn("bucket", F.to_date("entry_ts"))
    # The latest end so far: within a day, and over the days before.
    within = Window.partitionBy("spot_id", "bucket").orderBy("entry_ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    days = s.groupBy("spot_id", "bucket").agg(F.max("until").alias("latest"))
    days = days.select("spot_id", "bucket", F.max("latest").over(Window.partitionBy("spot_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    held = s.withColumn("held", F.max("until").over(within)).join(days, ["spot_id", "bucket"])
    clash = F.coalesce(F.greatest("held", "carried") > F.col("entry_ts"), F.lit(False))
    counts = held.groupBy("spot_id").agg(F.count("*").alias("sessions"), F.count_if(clash).alias("clashes"), F.min(F.when(clash, F.col("entry_ts"))).alias("first_clash_ts"))
    most = running_peaks(begins_and_ends(s, ["spot_id"]), ["spot_id"], "day").groupBy("spot_id").agg(F.max("peak").alias("most_at_once"))
    found = counts.filter("clashes > 0").join(most, "spot_id").join(spots.select(F.col("id").alias("spot_id"), "spot_number"), "spot_id", "left")
    return found.select("spot_id", "spot_number", "sessions", "clashes", "most_at_once", "first_clash_ts")


def run_daily_peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return daily_peak_occupancy(Tables(spark, root).gate_tickets)


def run_double_booked_spots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return double_booked_spots(t.parking_sessions, t.parking_spots)


def unattended_periods(shifts: DataFrame, tickets: DataFrame, as_of: Column) -> DataFrame:
    """Longest times without any running shift in which vehicles entered, with those vehicles and their fees.

    An entry is unattended if all shifts that began by then have ended. The last end so far and the next begin
    are looked up within the hour, and beyond it in one row per hour.
    """
    begins = shifts.select(F.col("start_ts").alias("ts"), F.coalesce("end_ts", as_of).alias("end")).filter("end >= ts").withColumn("begin", F.col("ts"))
    fee = F.when(F.col("exit_ts").isNotNull(), F.col("fee"))
    entries = (once_per_id(tickets.select("id", "entry_ts", "exit_ts", "fee")).filter("entry_ts IS NOT NULL")
               .groupBy(F.col("entry_ts").alias("ts")).agg(F.count("*").alias("vehicles"), F.sum(fee).alias("revenue")))
    times = begins.unionByName(entries, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "ts").cast("timestamp_ntz"))
    hours = times.groupBy("hour").agg(F.max("end").alias("end"), F.min("begin").alias("begin"))
    # What comes later is looked up in falling order: a frame that runs to the end is worked out anew for each row.
    others = lambda order: Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    hours = hours.select("hour", F.max("end").over(others(F.asc("hour"))).alias("ended_before"), F.min("begin").over(others(F.desc("hour"))).alias("begins_after"))
    within = lambda order: Window.partitionBy("hour").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = times.withColumn("ended", F.max("end").over(within(F.asc("ts")))).withColumn("next", F.min("begin").over(within(F.desc("ts"))))
    found = found.filter("vehicles IS NOT NULL").join(hours, "hour").withColumn("from_ts", F.greatest("ended", "ended_before"))
    return (found.filter("from_ts IS NULL OR from_ts < ts").groupBy("from_ts", F.coalesce("next", "begins_after").alias("to_ts"))
            .agg(F.sum("vehicles").alias("vehicles"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def run_unattended_periods(spark: SparkSession, root: str, as_of: str = "2025-03-24 18:00:00") -> DataFrame:
    t = Tables(spark, root)
    return unattended_periods(t.shifts, t.gate_tickets, F.lit(as_of).cast("timestamp_ntz"))
