"""Ranking that stays parallel when one key holds a large share of the rows.

A plain `row_number().over(Window.partitionBy(key).orderBy(...))` sends every row
of a key to one task. Plates are skewed (an unreadable-plate placeholder or a
fleet shuttle can hold a large share of all tickets), so ranks within a key are
computed in two levels instead:

1. rank inside (key, time bucket), where the bucket is the hour of the ordering
   timestamp, so a hot key is split over many tasks;
2. count rows per (key, bucket) with a partial aggregate, and turn the counts into
   offsets with a window over buckets only (a few thousand rows per key at most);
3. rank = offset of the bucket + rank inside it.

The result equals the one-window rank exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.sources.snapshots import new_location, write_and_reload


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def rank_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out: str,
                descending: bool = False, bucket_of: str | None = None, bucket_unit: str = "hour") -> DataFrame:
    """Add `out` = 1-based position of each row within `keys`, ordered by `order_cols`.

    `bucket_of` names a non-null timestamp column that orders rows the same way as
    the first order column (default: the first order column). Rows must have unique
    (keys, order_cols) for the rank to be a strict position.
    """
    keys = list(keys)
    bucket_src = bucket_of or order_cols[0]
    b = "__bucket"
    with_bucket = df.withColumn(b, F.date_trunc(bucket_unit, F.col(bucket_src)).cast("timestamp_ntz"))
    local = with_bucket.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*_order(order_cols, descending))))
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.partitionBy(*keys).orderBy(bucket_order)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    # Null-safe join: keys may be NULL and must still match their own group.
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local[b].eqNullSafe(offsets[b])]
    joined = local.join(offsets, cond, "inner").select(local["*"], offsets["__offset"])
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("long")).drop("__local", "__offset", b)


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `out` = 1-based position of each row in the total order `order`, without a single-task window.

    Rows are range-partitioned and sorted by `order`, numbered within their partition
    (monotonically_increasing_id holds the partition in its high bits and the row's index
    in the low 33) and written once. The partition sizes and the rows both come from those
    files: a second run of the range partitioning could draw other boundaries, and its
    counts would not fit the rows. Only the sizes, one row per partition, are combined in
    one place.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__row", F.monotonically_increasing_id()))
    numbered = write_and_reload(numbered, new_location(spark, "positions"))
    partition = F.shiftright("__row", 33)
    offsets = (numbered.groupBy(partition.alias("__partition")).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__before", F.sum("__n").over(Window.orderBy("__partition")) - F.col("__n")))
    # One row per partition: a bounded broadcast.
    return (numbered.withColumn("__partition", partition)
            .join(F.broadcast(offsets.drop("__n")), "__partition")
            .withColumn(out, F.col("__before") + F.col("__row").bitwiseAND((1 << 33) - 1) + 1)
            .drop("__partition", "__row", "__before"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "position") -> DataFrame:
    """The first k rows in `order`, with `out` = 1..k. The limit runs as a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def clamped_counter(events: DataFrame, keys: Sequence[str], order_cols: Sequence[str], a: str, b: str, start: str,
                    out: str, bucket_of: str | None = None, bucket_unit: str = "day") -> DataFrame:
    """Counter value before each event, where each event maps the counter c to max(c - a, b).

    Events of a key apply in `order_cols` order, from the starting value in column
    `start` (constant per key). The maps x -> max(x - a, b) compose into maps of the
    same form, (a1, b1) then (a2, b2) = (a1 + a2, max(b1 - a2, b2)), so the running
    composition is an associative scan: running sums and maxima inside each (key,
    time bucket), then the same over the per-bucket summaries of each key. No key is
    ever ordered in one task as a whole.
    """
    keys = list(keys)
    bk = "__bucket"
    src = bucket_of or order_cols[0]
    e = events.withColumn(bk, F.date_trunc(bucket_unit, F.col(src)).cast("timestamp_ntz"))
    w = (Window.partitionBy(*keys, bk).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = (e.withColumn("__p", F.sum(F.col(a)).over(w))
          .withColumn("__m", F.max(F.col(b) + F.col("__p")).over(w)))
    # Summary map of each bucket: (A, B) with B = max(b_i + P_i) - A.
    summ = e.groupBy(*keys, bk).agg(F.sum(F.col(a)).alias("__sa"), F.max(F.col(b) + F.col("__p")).alias("__sbp"),
                                    F.first(F.col(start)).alias("__c0"))
    summ = summ.withColumn("__sb", F.col("__sbp") - F.col("__sa"))
    wb = Window.partitionBy(*keys).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    wi = Window.partitionBy(*keys).orderBy(bk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summ = summ.withColumn("__spai", F.sum("__sa").over(wi)).withColumn("__spa", F.col("__spai") - F.col("__sa"))
    summ = summ.withColumn("__smb", F.max(F.col("__sb") + F.col("__spai")).over(wb))
    # Counter at the start of each bucket: c0 pushed through all earlier buckets.
    summ = summ.withColumn("__cs", F.when(F.col("__smb").isNull(), F.col("__c0")).otherwise(
        F.greatest(F.col("__c0") - F.col("__spa"), F.col("__smb") - F.col("__spa"))))
    j = e.join(summ.select(*keys, bk, "__cs"), [*keys, bk])
    after = F.greatest(F.col("__cs") - F.col("__p"), F.col("__m") - F.col("__p"))
    before = F.lag(after, 1).over(Window.partitionBy(*keys, bk).orderBy(*[F.col(c) for c in order_cols]))
    return (j.withColumn(out, F.coalesce(before, F.col("__cs")).cast("long"))
            .drop(bk, "__p", "__m", "__cs"))


def next_at_or_after(probes: DataFrame, events: DataFrame, keys: Sequence[str], probe_ts: str, event_ts: str,
                     out: str, bucket_unit: str = "day") -> DataFrame:
    """Add `out` = the earliest event time >= the probe's time among events with the same keys (as-of join).

    Inside each (keys, time bucket) a running minimum in falling time order finds the
    next event in the bucket; a per-bucket minimum, carried backwards over the few
    buckets of each key, supplies the next event when the probe's own bucket has none
    after it. (A frame that runs to the end would be worked out anew for each row.)
    """
    keys = list(keys)
    b = "__bucket"
    row_type = probes.schema
    p = probes.select(*[F.col(k) for k in keys], F.date_trunc(bucket_unit, F.col(probe_ts)).cast("timestamp_ntz").alias(b),
                      F.col(probe_ts).alias("__t"), F.lit(0).alias("__kind"), F.struct(*probes.columns).alias("__row"))
    e = events.select(*[F.col(k) for k in keys], F.date_trunc(bucket_unit, F.col(event_ts)).cast("timestamp_ntz").alias(b),
                      F.col(event_ts).alias("__t"), F.lit(1).alias("__kind"),
                      F.lit(None).cast(row_type).alias("__row")).filter(F.col("__t").isNotNull())
    u = p.unionByName(e)
    w = (Window.partitionBy(*keys, b).orderBy(F.desc("__t"), F.desc("__kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("__in_bucket", F.min(F.when(F.col("__kind") == 1, F.col("__t"))).over(w))
    hits = u.filter(F.col("__kind") == 0)
    per_bucket = e.groupBy(*keys, b).agg(F.min("__t").alias("__bmin"))
    spine = hits.select(*keys, b).distinct().unionByName(per_bucket.select(*keys, b)).distinct()
    spine = spine.join(per_bucket, [*keys, b], "left")
    later = spine.withColumn("__later", F.min("__bmin").over(
        Window.partitionBy(*keys).orderBy(F.desc(b)).rowsBetween(Window.unboundedPreceding, -1))).select(*keys, b, "__later")
    cond = [hits[k].eqNullSafe(later[k]) for k in keys] + [hits[b] == later[b]]
    j = hits.join(later, cond, "left")
    return j.select("__row.*", F.coalesce(hits["__in_bucket"], later["__later"]).alias(out))


def top_k_distinct(df: DataFrame, order: Sequence[Column], k: int, out: str = "position", factor: int = 4) -> DataFrame:
    """The first k distinct rows in `order`, for tables whose repeated rows are whole copies.

    The first k * factor raw rows are taken with a distributed top-k (no shuffle of the table)
    and de-duplicated. When at least k distinct rows remain they are exactly the first k distinct
    rows overall, because every row outside them orders after all of them. Otherwise, when copies
    crowd the head of the order, the whole table is de-duplicated first. The check looks at k *
    factor rows at most.
    """
    head = df.orderBy(*order).limit(k * factor).distinct().persist()
    if head.count() >= k:
        return top_k(head, order, k, out)
    head.unpersist()
    return top_k(df.distinct(), order, k, out)
