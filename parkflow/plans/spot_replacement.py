"""Spots saved as whole rows under their ids, as a table editor sends them.

A saved row replaces the spot with its id and frees that spot's old number, so whether a number is taken
depends on the time of the request. Only spots that are linked through the numbers they have or ask for
can affect each other: each such group is replayed on its own, and all groups at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab
from ..operators.desk import desk_actions
from ..sources import snapshots
from ..sources.parsing import integer_code
from ..sources.tables import Tables
from .desk_outcomes import linked_spots, replay


def saved_rows(requests: DataFrame) -> DataFrame:
    """EDIT_SPOT requests read as full spot rows, floor 1 by default, and whether each is `valid` by itself."""
    wanted = vocab.strip(F.col("p.spot_id"))
    rows = desk_actions(requests, "EDIT_SPOT").select(
        "request_id", "ts", F.when(wanted.rlike("^-?[0-9]{1,18}$"), wanted.cast("long")).alias("spot_id"), vocab.strip(F.col("p.spot_number")).alias("spot_number"),
        F.col("p.spot_type").alias("spot_type"), F.when(F.col("p.floor").isNull(), 1).otherwise(integer_code(F.col("p.floor"))).alias("floor"))
    valid = (F.col("spot_id").isNotNull() & F.char_length("spot_number").between(1, 10) & F.col("spot_type").isin(*vocab.VEHICLE_TYPES) & F.col("floor").isNotNull())
    return rows.withColumn("valid", F.coalesce(valid, F.lit(False)))


def replace_spots(requests: DataFrame, spots: DataFrame, base: str) -> DataFrame:
    """The outcome of each request: 'replaced', 'added' or 'rejected', with the row it saved. Steps are kept under `base`."""
    rows = snapshots.write_and_reload(saved_rows(requests), f"{base}/requests")
    asked = rows.filter("valid").select("request_id", "ts", "spot_id", F.col("spot_number").alias("number"))
    held = spots.select(F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("id").alias("spot_id"), F.col("spot_number").alias("number"))
    # Of the spots as they are, those count that a request names or whose number one asks for.
    held = held.join(asked.select("spot_id").distinct(), "spot_id", "left_semi").unionByName(held.join(asked.select("number").distinct(), "number", "left_semi")).distinct()
    events = snapshots.write_and_reload(asked.unionByName(held), f"{base}/events")
    parts = linked_spots(events.select("spot_id", "number").filter("number IS NOT NULL").distinct(), base)

    def settle(group: list[dict]) -> list[dict]:
        numbers, holders, outcomes = {}, {}, []  # numbers of each spot, and the spots that hold each number
        for event in group:
            spot, number = event["spot_id"], event["number"]
            if event["request_id"] is not None:
                if holders.get(number, set()) - {spot}:
                    continue
                outcomes.append({"request_id": event["request_id"], "outcome": "replaced" if spot in numbers else "added"})
                for old in numbers.pop(spot, ()):
                    holders[old].discard(spot)
            numbers.setdefault(spot, set()).add(number)
            holders.setdefault(number, set()).add(spot)
        return outcomes

    settled = replay(events.join(parts, "spot_id"), "part", settle, "request_id bigint, outcome string")
    saved = F.col("outcome") != "rejected"
    return (rows.join(settled, "request_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("rejected")))
            .select("request_id", "spot_id", "outcome", *(F.when(saved, F.col(c)).alias(c) for c in ("spot_number", "spot_type", "floor")), "ts"))


def spots_after_replacement(spots: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The spots with each id's last saved row in place of its old one."""
    last = (outcomes.filter("outcome <> 'rejected'").groupBy("spot_id").agg(F.max(F.struct("ts", "request_id", "spot_number", "spot_type", "floor")).alias("row"))
            .select(F.col("spot_id").alias("id"), "row.spot_number", "row.spot_type", F.lit("AVAILABLE").alias("status"), "row.floor", F.col("row.ts").alias("created_at")))
    return spots.join(last, "id", "left_anti").unionByName(last)


def run_replace_spots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = snapshots.new_location(spark, "replace_spots", out)
    outcomes = snapshots.write_and_reload(replace_spots(t.desk_requests, t.parking_spots, base), f"{base}/outcomes")
    snapshots.write_parquet(spots_after_replacement(t.parking_spots, outcomes), f"{base}/parking_spots")
    return outcomes.drop("ts")
