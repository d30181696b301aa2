"""Fingerprints that tell how far apart two texts are in edits: Order MinHash.

Each of the signature's parts has its own random order of the text's k-mers (k neighbouring characters,
numbered when they occur again). It takes the smallest few, puts them back into the order in which they
stand in the text, and hashes that tuple. Two texts agree in a part with a probability that falls with
the k-mers they do not share and with those that changed places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import read_table, rows_of

K = 5
PARTS = 64
TUPLE = 2
_AT_ONCE = 4096


class OrderMinHash:
    """Signatures of `parts` 16-bit numbers from tuples of `size` k-mers."""

    def __init__(self, k: int = K, parts: int = PARTS, size: int = TUPLE, seed: int = 42):
        draw = np.random.default_rng(seed)
        self.k, self.size = k, size
        self._powers = draw.integers(0, 1 << 32, k, np.uint32) | np.uint32(1)
        self._times = draw.integers(0, 1 << 32, (parts, 1), np.uint32) | np.uint32(1)
        self._orders = np.empty(parts * _AT_ONCE, np.uint32)  # used again for every text

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
        x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        return x ^ (x >> np.uint32(16))

    def _smallest(self, values: np.ndarray, columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The `size` smallest values of each row and their columns, for rows of `size` values at least."""
        rows, found, at = np.arange(len(values)), [], []
        for _ in range(self.size):
            least = values.argmin(axis=1)
            found.append(values[rows, least])
            at.append(least if columns is None else columns[rows, least])
            values[rows, least] = 0xFFFFFFFF
        return np.stack(found, 1), np.stack(at, 1)

    def __call__(self, text: str) -> np.ndarray:
        """The signature; a text without characters has zeros, one shorter than k counts as one k-mer."""
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(chars):
            return np.zeros(len(self._times), np.uint16)
        if len(chars) < self.k:
            chars = np.concatenate([chars, np.full(self.k - len(chars), 0x110000, np.uint32)])
        count = len(chars) - self.k + 1
        kmers = chars[:count] * self._powers[0]
        for i in range(1, self.k):
            kmers += chars[i:i + count] * self._powers[i]
        kmers = self._mixed(kmers)
        ordered = np.sort(kmers.astype(np.uint64) << np.uint64(32) | np.arange(count, dtype=np.uint64))
        kmers, place = (ordered >> np.uint64(32)).astype(np.uint32), ordered.astype(np.uint32)
        first = np.zeros(count, np.int64)
        new = np.nonzero(kmers[1:] != kmers[:-1])[0] + 1
        first[new] = new
        nth = (np.arange(count) - np.maximum.accumulate(first)).astype(np.uint32)
        numbered = self._mixed(kmers + nth * np.uint32(0x9E3779B9))
        while len(numbered) < self.size:
            kmers, place, numbered = np.append(kmers, np.uint32(0)), np.append(place, place[-1] + 1), np.append(numbered, np.uint32(0xFFFFFFFE))
        values, at = [], []
        for start in range(0, len(numbered), _AT_ONCE):
            start = min(start, len(numbered) - self.size)
            stretch = numbered[start:start + _AT_ONCE]
            some, columns = self._smallest(np.multiply(stretch, self._times, out=self._orders[:len(self._times) * len(stretch)].reshape(-1, len(stretch))))
            values.append(some)
            at.append(columns + start)
        if len(at) > 1:
            # The last stretch may repeat a k-mer of the one before it; it is the same one and must not count twice.
            both, columns = np.concatenate(values, 1), np.concatenate(at, 1)
            if len(numbered) % _AT_ONCE and len(numbered) % _AT_ONCE < self.size:
                both[:, -self.size:][np.isin(columns[:, -self.size:], columns[:, :-self.size])] = 0xFFFFFFFF
            _, chosen = self._smallest(both, columns)
        else:
            chosen = at[0]
        chosen = np.take_along_axis(chosen, np.argsort(place[chosen], axis=1), 1)
        mixed = np.zeros(len(self._times), np.uint32)
        for i in range(self.size):
            mixed = self._mixed(mixed * np.uint32(31) + kmers[chosen[:, i]] + np.uint32(1))
        return (mixed >> np.uint32(16)).astype(np.uint16)


def edited(text: str, other: str) -> str:
    """`text` with its second half replaced by as much of the beginning of `other`."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of `docs` (doc_id, text), and how close each is to an edited text and to the next document.

    The next document is that with the next smaller doc_id; after the last comes the first. Rows without a
    doc_id come last, rows that share one follow each other by text; null texts are empty. The edited text
    is `edited(text, next text)`. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, one row per row of `docs`; a single row is its own next one.

    The table is split at ids that exist, so the row after the end of each part is known beforehand and
    sent there too. Texts are shuffled once and read in order, never gathered.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([i / n for i in range(1, n)] or [0.5])
    cuts, largest = docs.agg(F.percentile_approx("doc_id", shares, F.lit(20 * n)), F.max("doc_id")).first()
    cuts = sorted({x for x in cuts or [] if x != largest}, reverse=True)[:n - 1]
    after = {cut: i for i, cut in enumerate(cuts)}  # the part that ends right before this id
    part = F.lit(0)
    if cuts:
        smaller = F.aggregate(F.lit(cuts), F.lit(0), lambda total, cut: total + F.when(cut >= F.col("doc_id"), 1).otherwise(0))
        part = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(smaller)
    rows = docs.select(part.cast("int").alias("part"), F.lit(0).alias("beyond"), "doc_id", "text")
    border = docs.filter(F.col("doc_id").isin([*cuts, largest]) if largest is not None else F.lit(True))
    ends = F.when(F.col("doc_id").eqNullSafe(F.lit(largest)), len(cuts))
    for cut, i in after.items():
        ends = ends.when(F.col("doc_id") == cut, i)
    rows = rows.unionByName(border.select(ends.cast("int").alias("part"), F.lit(1).alias("beyond"), "doc_id", "text"))
    rows = rows.repartitionById(n, "part").sortWithinPartitions("beyond", F.col("doc_id").desc_nulls_last(), "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, last, done = OrderMinHash(), None, False
        for batch in rows_of(batches, 500):
            out, ids = [], batch.column("doc_id")
            for i, (beyond, text) in enumerate(zip(batch.column("beyond").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                if done:
                    break
                now = signature(text)
                if last is not None:
                    last_id, last_text, before = last
                    changed = edited(last_text, text)
                    other = signature(changed)
                    out.append((last_id, len(last_text), hashlib.sha256(changed.encode()).hexdigest(), before.astype(">u2").tobytes().hex(),
                                other.astype(">u2").tobytes().hex(), float((before == other).mean()), float((before == now).mean())))
                last, done = (ids[i].as_py(), text, now), bool(beyond)
            if out:
                types = [ids.type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return rows.mapInArrow(run, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def run_order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of the whole documents table, each compared with an edited and with the next text."""
    return compare_with_next(read_table(spark, folder, "documents"))
