"""Per-plate ticket lifecycle over the entry and exit feeds.

Entries open tickets (ticket id = entry event id); exits close them, by ticket id or by
plate (the plate's newest open ticket). Events take effect one by one in (ts, event_id)
order, late rows in their own time place however late they are, and open tickets never expire.

Two streaming queries with Spark's keyed state, which commits with their checkpoints:

1. Keyed by blocks of ticket ids, so that an exit which names a ticket learns its plate. Exits that
   come before their ticket wait in the state.
2. Keyed by groups of plates. The state holds each plate's open tickets, and its events by
   day. New events are applied from their own day on, and later days only while what they
   start from has changed. Outcomes that a late event changes are sent again with a higher
   revision.

Both write through Spark's file sink, whose log makes a batch that is run again count once.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import posixpath
import sys
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions import tariffs, vocab
from ..operators.ingest import parse_entry_events, parse_exit_requests
from ..sources import snapshots
from ..sources.tables import Tables
from .common import read_stream

# The state functions run on executors; ship this module's code with them rather than requiring the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
TICKET = "plate string, plate_key string, entry_ts timestamp_ntz, from_start boolean"
EVENTS = f"kind string, event_id bigint, ts timestamp_ntz, ticket_id bigint, verify_key string, {TICKET}"
OUTCOMES = ("event_id bigint, revision int, ticket_id bigint, outcome string, fee int, ts timestamp_ntz, plate string, "
            "entry_ts timestamp_ntz")
EVENT_FIELDS, OUTCOME_FIELDS = ([c.split(" ")[0] for c in schema.split(", ")] for schema in (EVENTS, OUTCOMES))
EVENT, OUTCOME = Row(*EVENT_FIELDS), Row(*OUTCOME_FIELDS)
EPOCH = dt.datetime(1970, 1, 1)
TIERS = [(hours * 3_600_000_000, int(fee)) for hours, fee in tariffs.TIERS]
TIER_ABOVE = int(tariffs.TIER_ABOVE)
DAY = 86_400_000_000
#: So many neighbouring ticket ids share one value in the state.
BLOCK = 1024
#: Plates are dealt over so many groups, each with its own state.
PLATE_GROUPS = 4096
#: The day of the tickets that were open at the start: before all events.
START_DAY = -1


def ticket_events(start: DataFrame, entries: DataFrame, exits: DataFrame) -> DataFrame:
    """Streams of the ticket table and both feeds as one stream of typed events; copies of a row are kept."""
    null = lambda kind: F.lit(None).cast(kind)
    key = vocab.plate_key("plate").alias("plate_key")
    opened = start.filter(F.col("exit_ts").isNull()).select(
        F.lit("ticket").alias("kind"), F.col("id").alias("event_id"), F.col("entry_ts").alias("ts"), F.col("id").alias("ticket_id"),
        null("string").alias("verify_key"), "plate", key, "entry_ts", F.lit(True).alias("from_start"))
    entered = parse_entry_events(entries, copies=True).filter(F.col("reject_reason").isNull()).select(
        F.lit("ticket").alias("kind"), "event_id", "ts", F.col("event_id").alias("ticket_id"), null("string").alias("verify_key"),
        "plate", key, F.col("ts").alias("entry_ts"), F.lit(False).alias("from_start"))
    left = parse_exit_requests(exits, copies=True).filter(F.col("ticket_id").isNotNull() | F.col("lookup_plate").isNotNull()).select(
        F.lit("exit").alias("kind"), "event_id", "ts", "ticket_id", vocab.plate_key("verify_plate").alias("verify_key"),
        null("string").alias("plate"), F.when(F.col("ticket_id").isNull(), vocab.plate_key("lookup_plate")).alias("plate_key"),
        null("timestamp_ntz").alias("entry_ts"), F.lit(False).alias("from_start"))
    return opened.unionByName(entered).unionByName(left)


class TicketRouter(StatefulProcessor):
    """Keyed by block of ticket ids: gives exits that name a ticket its plate and entry. Until the ticket comes they have none.

    A call to the state store costs far more than a row, so the tickets of a block are kept as one value.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._tickets = handle.getValueState("tickets", "tickets string, waiting boolean")
        self._waiting = handle.getListState("waiting", EVENTS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        saved, waits = self._tickets.get() or ("{}", False)
        known = {int(i): (plate, plate_key, moment(entry), from_start) for i, (plate, plate_key, entry, from_start) in json.loads(saved).items()}
        exits, came = [], set()
        for row in (r[:len(EVENT_FIELDS)] for r in rows):
            kind, ticket_id = row[0], row[3]
            if ticket_id is None:
                yield EVENT(*row)
            elif kind == "exit":
                exits.append(row)
            elif ticket_id not in known:
                known[ticket_id] = row[5:]
                came.add(ticket_id)
                yield EVENT(*row)
        early = [row for row in exits if row[3] not in known]
        if came and waits:
            waited = [tuple(row) for row in self._waiting.get()]
            exits += [row for row in waited if row[3] in came]
            early += [row for row in waited if row[3] not in came]
            self._waiting.clear()
            waits = False
        for row in exits:
            yield EVENT(*row[:5], *known.get(row[3], row[5:]))
        if early:
            self._waiting.appendList(early)
        if came or early:
            tickets = {i: (plate, plate_key, None if entry is None else micros(entry), from_start) for i, (plate, plate_key, entry, from_start) in known.items()}
            self._tickets.update((json.dumps(tickets), waits or bool(early)))

    def close(self) -> None:
        pass


def micros(ts: dt.datetime) -> int:
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def moment(at: int | None) -> dt.datetime | None:
    return None if at is None else EPOCH + dt.timedelta(microseconds=at)


def tier_fee(duration: int) -> int:
    return next((fee for limit, fee in TIERS if duration <= limit), TIER_ABOVE)


def apply_day(plate_key: str, tickets: list[list], events: list[list]) -> list[list]:
    """Apply a day's events in order to a plate's open `tickets` ([entry, id, plate], sorted); returns the exits whose outcome changed.

    An event is [time, id, ticket it opens, exit, outcome so far, revision]. An exit is [ticket, from_start, verify_key],
    or [] when it only names the plate.
    """
    changed = []
    for e in events:
        at, number, opened, sought, before, revision = e
        if opened:
            bisect.insort(tickets, opened)
            continue
        ticket, outcome, place = None, "TICKET_NOT_FOUND", None
        if not sought:
            place = len(tickets) - 1 if tickets else None
        elif sought[1] or sought[0][:2] < [at, number]:
            ticket = sought[0]
            found = bisect.bisect_left(tickets, ticket)
            if found == len(tickets) or tickets[found] != ticket:
                outcome = "TICKET_USED"
            elif sought[2] is not None and sought[2] != plate_key:
                outcome = "INVALID_PLATE"
            else:
                place = found
        if place is not None:
            ticket, outcome = tickets.pop(place), "OK"
        result = [outcome, ticket, tier_fee(at - ticket[0]) if outcome == "OK" else None]
        if result != before:
            e[4:] = result, revision + 1
            changed.append(e)
    return changed


def turned(events: list[list]) -> Iterator[list]:
    """The tickets that applied events have opened or closed, once for each time."""
    for _, _, opened, _, result, _ in events:
        if opened:
            yield opened
        elif result and result[0] == "OK":
            yield result[1]


def turn(tickets: list[list], ticket: list) -> None:
    """Take a ticket out of the sorted `tickets`, or put it in when it isn't there."""
    place = bisect.bisect_left(tickets, ticket)
    if place < len(tickets) and tickets[place] == ticket:
        tickets.pop(place)
    else:
        tickets.insert(place, ticket)


class PlateTickets(StatefulProcessor):
    """Keyed by group of plates: each plate's open tickets, and its events by day. Sends the outcome of each exit, and again when it changes.

    Plates share the calls to the state store, as tickets do in `TicketRouter`. What was open before a late
    event follows from undoing the days since, so that no day has to keep a list of its open tickets.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._plates = handle.getValueState("plates", "plates string")  # for each plate its days and open tickets
        self._days = handle.getMapState("days", "day int", "events string")  # for each day the events of its plates

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[int, dict[str, list[list]]] = {}
        for row in rows:
            kind, number, ts, ticket_id, verify_key, plate, plate_key, entry, from_start = row[:len(EVENT_FIELDS)]
            at, ticket = micros(ts), None if ticket_id is None else [entry and micros(entry), ticket_id, plate]
            event = [at, number, ticket, None, None, 0] if kind == "ticket" else [at, number, None, [ticket, from_start, verify_key] if ticket else [], None, 0]
            day = START_DAY if kind == "ticket" and from_start else at // DAY
            new.setdefault(day, {}).setdefault(plate_key, []).append(event)
        saved = self._plates.get()
        plates = json.loads(saved[0]) if saved else {}

        # From its first new event on, a plate's known days are undone, and then applied again.
        first, again = {}, {}
        for day in sorted(new):
            for plate in new[day]:
                first.setdefault(plate, day)
        for plate, start in first.items():
            for day in plates.setdefault(plate, [[], []])[0]:
                if day >= start:
                    again.setdefault(day, []).append(plate)
        for day in again:
            events = self._read(day)
            for plate in again[day]:
                for ticket in turned(events[plate]):
                    turn(plates[plate][1], ticket)

        known = {day for days, _ in plates.values() for day in days}
        moved: dict[str, list[list]] = {plate: [] for plates_of_day in again.values() for plate in plates_of_day}  # open now but not before, or the reverse
        for day in sorted({*new, *again}):
            stored, came, changed = self._read(day) if day in known else {}, new.pop(day, {}), False
            for plate in {**came, **dict.fromkeys(again.get(day, ()))}:
                days, tickets = plates[plate]
                events = stored.setdefault(plate, [])
                if plate not in came and not moved[plate]:
                    for ticket in turned(events):
                        turn(tickets, ticket)
                    continue
                if plate in moved:
                    for ticket in turned(events):
                        turn(moved[plate], ticket)
                there = {(e[2] is None, e[1]) for e in events}
                for e in came.get(plate, ()):
                    if (e[2] is None, e[1]) not in there:
                        there.add((e[2] is None, e[1]))
                        events.append(e)
                events.sort(key=lambda e: (e[0], e[1]))
                for at, number, _, _, (outcome, ticket, fee), revision in apply_day(plate, tickets, events):
                    yield OUTCOME(number, revision, ticket and ticket[1], outcome, fee, moment(at), ticket and ticket[2], ticket and moment(ticket[0]))
                if plate in moved:
                    for ticket in turned(events):
                        turn(moved[plate], ticket)
                if day not in days:
                    days.append(day)
                changed = True
            if changed:
                self._days.updateValue((day,), (json.dumps(stored),))
        self._plates.update((json.dumps(plates),))

    def _read(self, day: int) -> dict[str, list[list]]:
        return json.loads(self._days.getValue((day,))[0])

    def close(self) -> None:
        pass


def _run(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Process all that is available into Parquet files and stop; a batch that is run again counts once."""
    query = rows.writeStream.format("parquet").outputMode("append").option("path", folder).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def settle_exits(spark: SparkSession, start: DataFrame, entries: DataFrame, exits: DataFrame, base: str) -> DataFrame:
    """Apply all input now available in the streams and return one outcome per exit event so far, with its time, plate and entry.

    `start` is the ticket table as a stream; its open tickets are there before any event. A later call with
    the same `base` goes on from the checkpoints.
    """
    routed, outcomes = posixpath.join(base, "routed"), posixpath.join(base, "outcomes")
    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        events = ticket_events(start, entries, exits)
        _run(events.withColumn("block", F.expr(f"coalesce(ticket_id, event_id) div {BLOCK}")).groupBy("block").transformWithState(TicketRouter(), EVENTS, "append", "none"),
             routed, posixpath.join(base, "_checkpoint_routed"))
        by_plate = spark.readStream.schema(EVENTS).parquet(routed).filter(F.col("plate_key").isNotNull())
        groups = by_plate.withColumn("group", F.expr(f"pmod(xxhash64(plate_key), {PLATE_GROUPS})")).groupBy("group")
        _run(groups.transformWithState(PlateTickets(), OUTCOMES, "append", "none"), outcomes, posixpath.join(base, "_checkpoint"))
    finally:
        spark.conf.set(PROVIDER, provider)

    # An exit whose ticket has not come has no plate, and so no outcome but this one.
    unknown = spark.read.schema(EVENTS).parquet(routed).filter("kind = 'exit' AND plate_key IS NULL").select(
        "event_id", F.struct(F.lit(0).alias("revision"), F.lit(None).cast("bigint").alias("ticket_id"), F.lit("TICKET_NOT_FOUND").alias("outcome"),
                             F.lit(None).cast("int").alias("fee"), "ts", F.lit(None).cast("string").alias("plate"),
                             F.lit(None).cast("timestamp_ntz").alias("entry_ts")).alias("last"))
    sent = spark.read.schema(OUTCOMES).parquet(outcomes).select("event_id", F.struct(*OUTCOME_FIELDS[1:]).alias("last"))
    last = sent.unionByName(unknown).groupBy("event_id").agg(F.max("last").alias("last")).select("event_id", "last.*")
    return snapshots.write_and_reload(last, posixpath.join(base, "result", uuid.uuid4().hex))


def stream_ticket_lifecycle(spark: SparkSession, start: DataFrame, entries: DataFrame, exits: DataFrame, base: str) -> DataFrame:
    """One outcome per exit event, as `settle_exits` finds it. Closed stays are also written as notification messages."""
    result = settle_exits(spark, start, entries, exits, base)
    messages = result.filter(F.col("outcome") == "OK").select(F.to_json(F.struct(
        F.lit("exit").alias("event"), "plate", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("time"),
        F.bround((F.timestamp_diff("MICROSECOND", F.col("entry_ts"), F.col("ts")) / 3.6e9), 2).alias("hours"),
        F.col("fee").cast("double").alias("fee"), F.col("ticket_id").alias("ticket_id"))).alias("value"))
    messages.write.mode("errorifexists").text(posixpath.join(base, "messages", uuid.uuid4().hex))
    return result.select("event_id", "ticket_id", "outcome", F.col("fee").cast("decimal(10,2)").alias("fee"))


def run_stream_ticket_lifecycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    feeds = (read_stream(spark, root, name) for name in ("gate_tickets", "entry_requests", "exit_requests"))
    return stream_ticket_lifecycle(spark, *feeds, snapshots.new_location(spark, "ticket_lifecycle", out))
