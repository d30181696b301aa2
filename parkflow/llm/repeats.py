"""Removing passages that occur more than once anywhere in a corpus, exactly, byte by byte.

A byte goes if it lies in a string of `length` bytes that also starts somewhere else. Among the strings
of ANCHOR bytes within each such window, the one with the least hash is its anchor. Equal windows have
equal anchors, so only places that share an anchor can match:

1. Every document lists its anchors, each with the run of window starts that it stands for and a hash of
   the text under them. Grouping finds the anchors that occur again. Runs with equal text count once.
2. The text of the different runs under one anchor is gathered in shards, whose suffixes are sorted by
   induction (`suffixsort`). A window repeats if it shares `length` bytes with a neighbour in that order.
3. The repeated windows go back to all documents that hold the run, and their bytes are removed.

An anchor with very many different runs, as at the edge of a passage that a large part of the corpus
quotes, would put them all into one shard. Its windows are hashed and counted one by one instead, which
spreads them over all tasks and gives the same result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import as_bytes, keep, read_table, rows_of
from parkflow.llm.suffixsort import sort_suffixes

LENGTH = 400
ANCHOR = 128
SHARD_BYTES = 4 << 20
#: Different runs of one anchor beyond which its windows are counted one by one.
CROWDED = 2000
_BASE = 0x9E3779B97F4A7C15
_TEXT_AT_ONCE = 4 << 20
_PLACE_BITS = 24


class Anchors:
    """Finds the anchors of windows of `length` bytes."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, min(anchor, length)
        self._values = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            steps = [np.full(len(data) + 1, np.uint64(b)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            for s in steps:
                s[0] = 1
            self._powers, self._inverse = (np.multiply.accumulate(s) for s in steps)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[:len(data)], out=sums[1:])
        return sums

    def _hashes(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (sums[end] - sums[start]) * self._inverse[:len(sums)][start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)

    def windows(self, text: bytes) -> np.ndarray:
        """Hashes of all windows of a text."""
        sums = self._sums(np.frombuffer(text, np.uint8))
        return self._hashes(sums, slice(None, -self.length), slice(self.length, None))

    def __call__(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Start and number of the windows of each anchor, the anchor's hash, and that of all text under the windows."""
        data = np.frombuffer(text, np.uint8)
        if len(data) < self.length:
            return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        sums = self._sums(data)
        hashes = self._hashes(sums, slice(None, -self.anchor), slice(self.anchor, None))
        # The least hash in each window: least from its start to a border, or from that border to its end.
        mask, width = np.uint64((1 << _PLACE_BITS) - 1), self.length - self.anchor + 1
        keys = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
        keys[:len(hashes)] = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
        to_end = np.minimum.accumulate(keys.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(keys.reshape(-1, width), axis=1).ravel()
        place = (np.minimum(to_end[:len(hashes) - width + 1], from_start[width - 1:len(hashes)]) & mask).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        count = np.diff(np.append(start, len(place)))
        return start, count, hashes[place[start]], self._hashes(sums, start, start + count + self.length - 1)


def _stretches(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """A very long text in stretches that have every window in exactly one of them."""
    for at in range(0, max(1, len(text) - length + 1), _TEXT_AT_ONCE):
        yield at, text[at:at + _TEXT_AT_ONCE + length - 1]


def _spans(starts: np.ndarray) -> list[int]:
    """Neighbouring numbers joined: begin, end, begin, end, ..."""
    if not len(starts):
        return []
    gap = np.flatnonzero(starts[1:] != starts[:-1] + 1)
    return np.stack([starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [-1]])] + 1], 1).ravel().tolist()


def repeated_windows(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Where windows start that occur again, per document: doc_id, text_hash and starts (from, number), in bytes.

    `docs` has doc_id, text_hash and text. Documents without such windows are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Anchors(length, anchor)
        for batch in rows_of(batches, 1000):
            rows, found = [], []
            for row, text in enumerate(as_bytes(batch.column("text"))):
                for at, part in _stretches(text, length):
                    start, *rest = find(part)
                    rows.append(np.full(len(start), row))
                    found.append((start + at, *rest))
            start, count, key, content = (np.concatenate(x) for x in zip(*found, strict=True))
            ids = batch.select(["doc_id", "text_hash"]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(start), pa.array(count.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))],
                                             ["doc_id", "text_hash", "start", "windows", "anchor", "content"])

    runs = docs.select("doc_id", "text_hash", "text").mapInArrow(list_runs, f"doc_id {id_type}, text_hash long, start long, windows int, anchor long, content long")
    runs = keep(runs, "anchor_runs")
    different = runs.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("first"))
    different = keep(different, "different_runs")
    anchors = different.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("times").alias("fewest")).filter("runs > 1 and fewest = 1")
    # Where all runs under an anchor occur twice, or there is one, equal text has settled it.
    open_runs = different.join(keep(anchors, "open_anchors"), "anchor").select("anchor", "content", "times", "runs", "first.*")
    texts = docs.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    open_runs = open_runs.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select(
        "anchor", "content", "times", "runs", F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("windows") + length - 1).alias("piece"))
    open_runs = keep(open_runs, "open_runs")

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces = [], []
        for batch in batches:
            keys.append(batch.select(["anchor", "content"]))
            pieces += as_bytes(batch.column("piece"))
        if not pieces:
            return
        size = np.array([len(p) for p in pieces])
        text = np.zeros(size.sum() + 1, np.uint16)
        text[:-1] = np.frombuffer(b"".join(pieces), np.uint8)
        text[:-1] += 1
        begin, windows = np.cumsum(size) - size, size - length + 1
        del pieces
        order, shared = sort_suffixes(text, length)
        is_window = np.zeros(len(text) + 1, np.int8)
        is_window[begin] += 1
        is_window[begin + windows] -= 1
        at = np.flatnonzero(np.cumsum(is_window[:-1], dtype=np.int8)[order])
        near = np.minimum.reduceat(shared, at + 1 - (at == len(order) - 1)) if len(at) else at  # from each window to the next
        near = near[:-1] >= length
        found = np.sort(order[at[np.append(near, False) | np.insert(near, 0, False)]])
        cuts = np.searchsorted(found, np.append(begin, len(text)))
        spans = [_spans(found[a:b] - s) for a, b, s in zip(cuts[:-1], cuts[1:], begin, strict=True)]
        table = pa.Table.from_batches(keys).append_column("spans", pa.array(spans, pa.list_(pa.int32())))
        yield from table.combine_chunks().to_batches()

    result = "anchor long, content long, spans array<int>"
    total = open_runs.filter(F.col("runs") <= CROWDED).agg(F.sum(F.length("piece"))).first()[0] or 0
    sorted_runs = (open_runs.filter(F.col("runs") <= CROWDED).select("anchor", "content", "piece")
                   .repartition(math.ceil(total / SHARD_BYTES) or 1, "anchor").mapInArrow(sort_shard, result))

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Anchors(length, anchor)
        for batch in rows_of(batches, 500):
            found = [hashes.windows(p).view(np.int64) for p in as_bytes(batch.column("piece"))]
            size = [len(f) for f in found]
            ids = batch.select(["anchor", "content"]).take(pa.array(np.repeat(np.arange(len(size)), size)))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in size])), pa.array(np.concatenate(found))],
                                             ["anchor", "content", "at", "window"])

    windows = open_runs.filter(F.col("runs") > CROWDED).select("anchor", "content", "piece").mapInArrow(list_windows, "anchor long, content long, at int, window long")
    again = keep(windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1"), "crowded_windows")
    crowded_runs = (windows.join(again, ["anchor", "window"]).groupBy("anchor", "content")
                    .agg(F.flatten(F.array_sort(F.collect_list(F.array(F.col("at"), F.col("at") + 1)))).alias("spans")))

    # Runs whose text occurs twice repeat as a whole; of the others, the windows found above.
    twice = different.filter("times > 1").select("anchor", "content", F.array(F.lit(0), F.col("first.windows")).alias("spans"))
    found = sorted_runs.unionByName(crowded_runs).filter(F.size("spans") > 0).join(different.filter("times > 1").select("anchor", "content"), ["anchor", "content"], "left_anti")
    repeated = keep(twice.unionByName(found), "repeated_runs")
    return (runs.join(repeated, ["anchor", "content"]).groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("start", "spans")).alias("starts")))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each of `docs` (doc_id, text) without the bytes that lie in a string of `length` bytes that starts anywhere else too.

    Returns doc (a struct of all columns), kept (the remaining bytes), n_bytes, n_removed and spans (the
    removed runs: begin, end, begin, ...), one row per row of `docs`. Matches never cross documents.
    Null and empty texts have nothing to remove; of copies of a text nothing stays that is long enough.
    """
    packed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("doc")).withColumn("text_hash", F.xxhash64("text"))
    found = repeated_windows(packed.select("doc_id", "text_hash", "text"), length).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    joined = packed.join(keep(found, "repeated_windows"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select("doc", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 500):
            kept, sizes, removed = [], [], []
            for text, starts in zip(as_bytes(batch.column("doc").field("text")), batch.column("starts").to_pylist(), strict=True):
                spans: list[int] = []
                windows = sorted((s["start"] + a, s["start"] + b) for s in starts or () for a, b in zip(s["spans"][::2], s["spans"][1::2], strict=True))
                for begin, end in windows:
                    end += length - 1
                    if spans and begin <= spans[-1]:
                        spans[-1] = max(end, spans[-1])
                    else:
                        spans += [begin, end]
                borders = [0, *spans, len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                sizes.append(len(text))
                removed.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, k in zip(sizes, kept, strict=True)], pa.int64()),
                                              pa.array(removed, pa.list_(pa.int64()))], ["doc", "kept", "n_bytes", "n_removed", "spans"])

    shape = joined.select("doc", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("array<long>").alias("spans"))
    return joined.mapInArrow(cut, shape.schema)


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with repeated passages cut from their texts; all rows and columns stay.

    A character that a cut would leave in parts goes as a whole. Texts with nothing to cut stay as they are, null too.
    """
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).when(whole.isNotNull(), whole).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return cut_repeats(docs, length).select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text of the whole documents table once repeated passages are cut."""
    cut = cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
