"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A fingerprint has 64 bits. It is cut into three segments; when two fingerprints differ in two bits at
most, then somewhere in the circle of segments one is equal and the next differs in one bit at most.
The second of the two is decoded with the perfect binary Golay code (23 bits, radius 3): it gets the
index of its nearest codeword, and when that is 3 bits away, the indices of the five codewords 4 bits
away as well. Segments one bit apart always share an index, so a join on (equal segment, index) finds
every pair, and a bit count verifies it. Equal fingerprints count once in the join, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import as_bytes, keep, linked_groups, read_table, rows_of, words_of

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
#: Position and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if more than half of the shingles' XXH64 hashes have it; no words give 0."""
    words = words_of(text)
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    last = max(0, len(words) - shingle_words)
    starts = [0] + [end + 1 for end in ends[:last]]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(starts), _HASHES_AT_ONCE):
        some = starts[first:first + _HASHES_AT_ONCE]
        stops = ends[first + shingle_words - 1:first + shingle_words - 1 + len(some)] or ends[-1:]
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(some, stops, strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


@cache
def golay_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes the bit patterns that lead to codewords at distance 3 or less, or 4 (six at most)."""
    info = np.arange(1 << 12, dtype=np.int64)
    codewords = (info << 11) | golay_syndrome(info << 11)
    weights = np.bitwise_count(codewords)
    sevens = codewords[weights == 7]
    patterns = np.zeros((1 << 11, 6), np.int64)
    bits = [0, *(1 << i for i in range(23))]
    leaders = {a | b | c for a in bits for b in bits for c in bits}
    for error in leaders:
        near = [error]
        if error.bit_count() == 3:
            near += [int(error ^ w) for w in sevens[(sevens & error) == error]]
        patterns[int(golay_syndrome(np.array([error]))[0])] = (near * 6)[:6]
    return patterns


def golay_syndrome(vectors: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit vectors by the generator polynomial."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Six codeword indices (12 bits, repeated where there are fewer) for each 23-bit segment."""
    return (segment[:, None] ^ golay_patterns()[golay_syndrome(segment)]) >> 11


def join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row number, key) of every distinct join key of the fingerprints."""
    bits = fingerprints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i in range(3):
        near = np.sort(codeword_indices(parts[(i + 1) % 3]), axis=1)
        new = np.ones_like(near, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, _ = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) | (parts[i][row] << 12) | near[new])
    return np.concatenate(rows), np.concatenate(keys)


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc (a struct of all columns of `docs`) and fingerprint (long) for each document."""
    packed = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 2000):
            prints = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(prints.view(np.int64))], ["doc", "fingerprint"])

    return packed.mapInArrow(run, packed.select("doc", F.lit(0).cast("long").alias("fingerprint")).schema)


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """One row (fingerprint, component_id, first) per distinct fingerprint of `prints` (doc_id, fingerprint).

    component_id is the smallest doc_id that fingerprints at most MAX_BITS apart lead to, step by step,
    null if none of these documents has an id; `first` is the fingerprint of that document.
    """
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 50_000):
            values = batch.column("fingerprint").to_numpy()
            row, key = join_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], ["key", "f"])

    keys = distinct.select("fingerprint").mapInArrow(run, "key long, f long")
    pairs = (keys.alias("x").join(keys.alias("y"), "key")
             .filter((F.col("x.f") < F.col("y.f")) & (F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= MAX_BITS))
             .select(F.col("x.f").alias("a"), F.col("y.f").alias("b")))
    groups = (distinct.join(linked_groups(pairs).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = keep(groups, "fingerprint_groups")
    ids = keep(groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("first")), "first_documents")
    return groups.join(ids, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.fingerprint").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document with its fingerprint and the group of near-copies it belongs to.

    `docs` has doc_id and text; other columns are not looked at. Returns doc_id, fingerprint (16 hex
    digits) and component_id, one row per row of `docs`. Fingerprints link at MAX_BITS differing bits or
    fewer. Null and empty texts, and texts of white space only, have fingerprint zero and link like any other.
    """
    prints = keep(add_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc.doc_id", "fingerprint"), "simhash")
    groups = keep(fingerprint_groups(prints), "simhash_groups")
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with one document of each group of near-copies, that with the smallest doc_id; all columns stay.

    Of rows that repeat that doc_id and text one stays. A group without any doc_id keeps one row too.
    """
    prints = keep(add_fingerprints(docs, shingle_words), "simhash_documents")
    firsts = (fingerprint_groups(prints.select("doc.doc_id", "fingerprint"))
              .select(F.col("first").alias("fingerprint"), F.col("component_id").alias("id")).distinct())
    kept = prints.withColumn("id", F.col("doc.doc_id")).join(
        firsts.withColumnRenamed("id", "first_id").withColumnRenamed("fingerprint", "first"),
        (F.col("first") == F.col("fingerprint")) & F.col("id").eqNullSafe(F.col("first_id")))
    return kept.dropDuplicates(["fingerprint", "id"]).select("doc.*")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
