"""Packing documents into training sequences of fixed length by minimum bin slack.

Texts become token ids, each document ends with an end id, and longer ones are cut into pieces. Only
the number of pieces of each length matters for how full the sequences get, so the plan is made from
that histogram, which has one entry per possible length whatever the size of the corpus. For each kind
of sequence, subset sums over the available lengths, kept as bits of one number, find the fullest
feasible combination; it is taken as often as the counts allow and then removed. The pieces, ranked
within their length, then find their places in the plan.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import MadeByWorkers, keep, read_table, rows_of
from parkflow.operators.ranking import global_positions

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Byte-level BPE never joins what stands before a single blank with the blank and what follows it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_MEMO_PARTS = 300_000
_MEMO_CHARS = 40


def _cut(text: str) -> list[str]:
    """`text` without the single blanks between other characters. Most texts have no other blanks, and a plain split is quicker than the pattern."""
    parts = text.split(" ")
    return parts if "" not in parts and parts == list(map(str.strip, parts)) else _CUT.split(text)


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers; frequent parts between blanks are encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._memo: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._has_blank = np.zeros(max(vocabulary.values()) + 1, bool)  # whether a token starts with a blank, which byte-level BPE writes as \u0120
        self._has_blank[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """Ids of words without blanks, each with one before it: encoded as one text, since every word costs more on its own."""
        ids = self._ids(["".join(f" {word}" for word in words)])[0]
        starts = np.flatnonzero(self._has_blank[np.frombuffer(ids, "<u4")]) * 4
        return [ids[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(ids)])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        memo, firsts, rests = self._memo, [], []
        for text in texts:
            first, *rest = _cut(text)
            firsts.append(first)
            rests.append(rest)
        new = set().union(*rests).difference(memo)
        words, others = [part for part in new if " " not in part], [part for part in new if " " in part]
        memo.update(zip(words, self._ids_of_words(words), strict=True))
        ids = self._ids(firsts + [f" {part}" for part in others])
        memo.update(zip(others, ids[len(firsts):], strict=True))
        out = [b"".join([first, *map(memo.__getitem__, rest)]) for first, rest in zip(ids, rests, strict=False)]
        for part in new:
            if len(part) > _MEMO_CHARS or len(memo) > _MEMO_PARTS:
                del memo[part]
        return out


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of `docs` (doc_id, text): doc_id, piece, start, length and ids (32-bit little-endian numbers).

    A document is its token ids and `end_id`; null and empty texts are `end_id` alone. A document of more
    than `length` ids is cut so that all its pieces but the first are full.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(MadeByWorkers(Encoder, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder.value, np.array([end_id], "<u4").tobytes()
        for batch in rows_of(batches, 200):
            rows = []
            for key, ids in zip(batch.column("doc_id").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()]), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % length or min(total, length), total, length), total]
                rows += [(key, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces (length: how many) whose lengths add up to as much of `room` as any choice from `counts` can.

    Bit s of `sums` says whether some choice adds up to s. Among equals, long pieces are preferred, which
    leaves short ones to fill later gaps.
    """
    sums, layers = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, step = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            step = min(step, left)
            layers.append((length, step, sums))
            sums |= (sums << (length * step)) & mask
            left, step = left - step, step * 2
    chosen: dict[int, int] = {}
    total = sums.bit_length() - 1
    for length, step, before in reversed(layers):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + step
            total -= length * step
    return chosen


def plan(counts: dict[int, int], length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go: rows (piece length, first rank, pieces per sequence, first sequence, offset), sorted.

    Each kind of sequence starts with the longest piece left and is filled by `fullest`. The number of
    kinds depends on the number of different lengths, not on that of pieces.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest) and k <= length - longest}
        chosen = fullest(rest, length - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for k, n in sorted(chosen.items(), reverse=True):
            rows.append((k, used[k], n, sequence, offset))
            offset += k * n
            used[k] += n * times
            left[k] -= n * times
            if not left[k]:
                del left[k]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to `pieces` (doc_id, piece, length and any other columns).

    Sequences hold `length` tokens at most and have no gaps. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # `length` rows at most
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0, *(counts[k] for k in lengths)]).tolist(), strict=False))
    places = plan(counts, length)
    starts = np.array([before[k] for k in places[:, 0].tolist()], np.int64) + places[:, 1]
    ranked = global_positions(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("position").to_numpy() - 1
            row = np.searchsorted(starts, at, "right") - 1
            size, _, each, sequence, offset = places[row].T
            nth = at - starts[row]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence + nth // each), pa.array(offset + nth % each * size)],
                                             ["row", "sequence_id", "offset"])

    rows = ranked.select(F.struct(*pieces.columns).alias("row"), "position")
    schema = rows.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return rows.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of `docs` (doc_id, text) with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_path, length)
    return pack(keep(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), length)


def run_packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences, with the tokenizer in TOKENIZER_DIR unless a path is given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents"), path)
