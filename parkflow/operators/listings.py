"""The fixed listings of the site's pages, each with a stated order and a tie-break, and positions.

vehicles: newest registration first; spots: by floor, then spot number; tickets: by id;
operators: by id. Positions come from a range-partitioned sort, not a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables, once_per_id
from .ranking import global_positions

# Sort keys of each listing, in order; every listing ends with its id in the same direction.
LISTING_ORDERS = {
    "vehicles": [("created_at", "desc"), ("id", "desc")],
    "parking_spots": [("floor", "asc"), ("spot_number", "asc"), ("id", "asc")],
    "gate_tickets": [("id", "asc")],
    "operators": [("id", "asc")],
}


def sorted_listing(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Rows of `df` with `position` (1-based) in the order of `keys` ((column, 'asc' | 'desc'), NULLs last)."""
    order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in keys]
    return global_positions(df, order).orderBy("position")


def page_listing(tables: Tables, name: str) -> DataFrame:
    """One of the site's fixed listings of a table (tickets once per id)."""
    df = tables[name]
    if name == "gate_tickets":
        df = once_per_id(df.drop("device_info"))
    return sorted_listing(df, LISTING_ORDERS[name])


def run_vehicle_listing(spark: SparkSession, root: str) -> DataFrame:
    return page_listing(Tables(spark, root), "vehicles")


def run_spot_listing(spark: SparkSession, root: str) -> DataFrame:
    return page_listing(Tables(spark, root), "parking_spots")
