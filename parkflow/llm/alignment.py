"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte the text falls into groups,
and within a group every token of one is linked with every token of the other. How many documents link a pair
tells which links carry over between the vocabularies.

A long text is handled in byte ranges by different tasks. A range tokenizes from where either tokenizer can
start afresh, so the two may begin at different bytes, and yields a fragment: tokens before the first common
end, closed groups, and tokens after the last. Joining two fragments closes the groups between them. This is
associative, so fragments are joined in a tree, and only their open ends travel.

Counts are gathered by block, the texts of one task up to a bounded number of different words, so what is
shuffled is a block's distinct pairs and not the links of every document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import keep, read_table, rows_of

FIRST_TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
#: Characters of a range of a long text.
RANGE = 1 << 16
#: Fragments joined by one task in a round.
JOINED = 16
#: Different words in a block, which bound what a task holds.
WORDS = 150_000

#: Both tokenizers start afresh at a single blank between two words.
_WORD = re.compile(r"(?<=\S) (?=\S)")
#: The first one starts afresh at white space after a word, and at punctuation after a letter or digit.
_FRESH = re.compile(r"(?<=\S)(?=\s)|(?<=[^\W_])(?=[!-/:-@\[-`{-~])")
_LOW = (1 << 32) - 1


class Tokens(NamedTuple):
    """Token ids of a text and the bytes at which they end."""

    ids: np.ndarray
    ends: np.ndarray


class Tokenizers:
    """A byte-level tokenizer and one of pieces with byte fallback, from their files."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first, self._second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.encode_special_tokens = True
        with open(first, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self._first_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._first_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one letter per byte
        pieces = [self._second.id_to_piece(i) for i in range(self._second.vocab_size())]
        self._second_bytes = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._joined = {p[i:i + 2].replace("▁", " ") for p in pieces for i in range(len(p) - 1)}
        self._second_sizes = np.array([len(x) for x in self._second_bytes])
        self.names = [f"{i}{end}" for i in range(max(len(self._first_sizes), len(pieces))) for end in ",|;"]

    def fresh(self, text: str, at: int) -> tuple[int, int]:
        """The first places from `at` on where each tokenizer can start afresh."""
        if at <= 0 or at >= len(text):
            return (0, 0) if at <= 0 else (len(text), len(text))
        first, second = _FRESH.search(text, at), at
        while second < len(text) and text[second - 1:second + 1] in self._joined:
            second += 1
        return first.start() if first else len(text), second

    def first(self, texts: list[str], at: int = 0) -> Tokens:
        """Tokens of texts that follow each other from byte `at` on."""
        ids = np.fromiter(chain.from_iterable(x.ids for x in self._first.encode_batch_fast(texts, add_special_tokens=False)), np.int64)
        return Tokens(ids, at + np.cumsum(self._first_sizes[ids]))

    def second_lists(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of each text, and whether they give it back. The tokenizer puts a blank before every text."""
        own = [x[0] == " " and len(x) > 1 for x in texts]
        lists = self._second.encode([x[1:] if o else "\n" + x for x, o in zip(texts, own)], num_threads=1)
        lists = [x if o else x[2:] for x, o in zip(lists, own)]
        joined = lambda ids: b"".join(map(self._second_bytes.__getitem__, ids))
        if joined(chain.from_iterable(lists)) == "".join(texts).encode():
            return lists, [True] * len(texts)
        return lists, [joined(x) == t.encode() for x, t in zip(lists, texts)]

    def second(self, lists: list[list[int]], at: int = 0) -> Tokens:
        """Tokens of what `second_lists` gave."""
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        return Tokens(ids, at + np.cumsum(self._second_sizes[ids]))


@functools.lru_cache(maxsize=2)
def _tokenizers(first: str, second: str) -> Tokenizers:
    return Tokenizers(first, second)


class Groups(NamedTuple):
    """Closed groups: the ids of both sides in order, and how many each group has."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def texts(self, names: list[str], firsts: np.ndarray | None = None) -> list[str]:
        """Each group as `a1,a2|b1` with a semicolon after it; `names` has each id before a comma, a bar and a semicolon.

        With `firsts`, the groups from each of these on make one text.
        """
        a_last, b_last = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)
        a_at = np.arange(len(self.a)) + np.repeat(b_last - self.b_sizes, self.a_sizes)
        b_at = np.arange(len(self.b)) + np.repeat(a_last, self.b_sizes)
        both = np.empty(len(self.a) + len(self.b), np.int64)
        both[a_at], both[b_at] = self.a * 3, self.b * 3
        both[a_at[a_last - 1]] += 1
        both[b_at[b_last - 1]] += 2
        parts = list(map(names.__getitem__, both.tolist()))
        cuts = np.concatenate([[0], a_last + b_last])
        cuts = (cuts if firsts is None else np.append(cuts[firsts], len(parts))).tolist()
        return ["".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])]

    def take(self, which: np.ndarray) -> Groups:
        """Some of the groups."""
        side = lambda ids, sizes: ids[_ranges((np.cumsum(sizes) - sizes)[which], sizes[which])]
        return Groups(side(self.a, self.a_sizes), side(self.b, self.b_sizes), self.a_sizes[which], self.b_sizes[which])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes first, then all second ones, and so on: small numbers then compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


class Fragment(NamedTuple):
    """Tokens of both sides up to a common end, and after the last one. Not closed: there is no common end, and all tokens are in the head."""

    closed: bool
    head: tuple[Tokens, Tokens]
    tail: tuple[Tokens, Tokens]


def cut_groups(a: Tokens, b: Tokens, begins: bool) -> tuple[Fragment, Groups, np.ndarray]:
    """The fragment that tokens make, its closed groups and the bytes at which these end. begins: both sides begin at the same byte."""
    ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
    a_cuts, b_cuts = ([*[0] * begins, *np.searchsorted(t.ends, ends, "right")] for t in (a, b))
    part = lambda t, i, j: Tokens(t.ids[i:j], t.ends[i:j])
    if not a_cuts:
        return Fragment(False, (a, b), (part(a, 0, 0), part(b, 0, 0))), Groups(a.ids[:0], b.ids[:0], a.ids[:0], b.ids[:0]), ends
    i, j, k, m = a_cuts[0], a_cuts[-1], b_cuts[0], b_cuts[-1]
    made = Fragment(True, (part(a, 0, i), part(b, 0, k)), (part(a, j, None), part(b, m, None)))
    return made, Groups(a.ids[i:j], b.ids[k:m], np.diff(a_cuts), np.diff(b_cuts)), ends[not begins:]


def join_fragments(left: Fragment, right: Fragment) -> tuple[Fragment, Groups | None]:
    """Both as one fragment, and the groups that close between them. Joining is associative."""
    both = lambda x, y: tuple(Tokens(*map(np.concatenate, zip(s, t))) for s, t in zip(x, y))
    if not left.closed:
        return Fragment(right.closed, both(left.head, right.head), right.tail), None
    between, groups, _ = cut_groups(*both(left.tail, right.head), True)
    return Fragment(True, left.head, right.tail if right.closed else between.tail), groups


class Block:
    """What the texts of a block link: its different words, or groups of long texts, and the pairs of each."""

    def __init__(self, tokenizers: Tokenizers):
        self._tokenizers = tokenizers
        self.index: dict[str, int] = {}
        self._texts: list[str] = []
        self._groups: list[tuple[Groups, np.ndarray]] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.rows: list[dict] = []

    def _add(self, keys: list[str], groups: Groups, owner: np.ndarray) -> None:
        first = len(self._texts)
        firsts = np.searchsorted(owner, np.arange(len(keys)))
        self.index.update(zip(keys, range(first, first + len(keys))))
        self._texts += groups.texts(self._tokenizers.names, firsts)
        each = np.stack([groups.a_sizes, groups.b_sizes, np.ones_like(owner), groups.a_sizes * groups.b_sizes], axis=1)
        self.sizes = np.concatenate([self.sizes, np.add.reduceat(each, firsts)])
        self._groups.append((groups, owner + first))

    def add_words(self, words: set[str]) -> None:
        """Tokenize words that are new; those that the second tokenizer changes get the index -1."""
        new = [w for w in words if w not in self.index]
        texts = [" " + w for w in new]
        lists, kept = self._tokenizers.second_lists(texts)
        self.index.update((w, -1) for w, k in zip(new, kept) if not k)
        new, texts = ([x for x, k in zip(xs, kept) if k] for xs in (new, texts))
        if new:
            a, b = self._tokenizers.first(texts), self._tokenizers.second([x for x, k in zip(lists, kept) if k])
            _, groups, ends = cut_groups(a, b, True)
            self._add(new, groups, np.searchsorted(np.cumsum([len(t.encode()) for t in texts]), ends))

    def add_text(self, text: str | None, words: list[str], row: dict) -> None:
        which = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if not text or which.min() < 0:
            self._add_row(which[:0], row | {"groups_sha256": ""})
        else:
            self._add_row(which, row | {"groups_sha256": hashlib.sha256("".join(map(self._texts.__getitem__, which.tolist()))[:-1].encode()).hexdigest()})

    def add_groups(self, groups: Groups, row: dict) -> None:
        """Closed groups of a long text; equal groups share an entry."""
        keys = ["\0" + t for t in groups.texts(self._tokenizers.names)]
        new = {k: i for i, k in enumerate(keys) if k not in self.index}
        if new:
            self._add([*new], groups.take(np.array([*new.values()])), np.arange(len(new)))
        self._add_row(np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys)), row)

    def _add_row(self, which: np.ndarray, row: dict) -> None:
        entries, times = np.unique(which, return_counts=True)
        sums = times @ self.sizes[entries]
        self.rows.append(row | dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums.tolist())) | {"entries": entries, "times": _packed(times)})

    def finish(self, name: str) -> Iterator[dict]:
        """The rows of all texts, and one row with the block's pairs, the documents that link them, and the pairs of each entry."""
        codes, links, owners = [], [], []
        for groups, owner in self._groups:
            number = np.arange(len(owner))
            (a, a_times), (b, b_times) = (np.unique(np.repeat(number, sizes) << 32 | ids, return_counts=True) for ids, sizes in ((groups.a, groups.a_sizes), (groups.b, groups.b_sizes)))
            b_cuts = np.searchsorted(b >> 32, np.arange(len(owner) + 1))
            some = np.diff(b_cuts)[a >> 32]
            second, first = _ranges(b_cuts[a >> 32], some), np.repeat(np.arange(len(a)), some)
            codes.append((a[first] & _LOW) << 32 | b[second] & _LOW)
            links.append(a_times[first] * b_times[second])
            owners.append(owner[a[first] >> 32])
        none = [np.zeros(0, np.int64)]
        pairs, which = np.unique(np.concatenate(codes or none), return_inverse=True)
        starts = np.searchsorted(np.concatenate(owners or none), np.arange(len(self._texts) + 1))
        documents, many = np.zeros(len(pairs), np.int64), np.diff(starts)
        for row in self.rows:
            entries = row["entries"]
            linked = which[_ranges(starts[entries], many[entries])]
            if row["text_no"] is None:
                documents[linked] += 1  # once per pair, however often it is listed
            else:
                row["linked"] = pairs[np.unique(linked)]
            yield row | {"block": name, "entries": _packed(entries)}
        yield {"block": name, "pairs": pairs, "documents": documents, "starts": _packed(starts),
               "which": _packed(which), "links": np.concatenate(links or none).astype("<i8").tobytes()}


TOKENS = "struct<a:array<long>,a_ends:array<long>,b:array<long>,b_ends:array<long>>"
GROUPS = "a array<long>, b array<long>, a_sizes array<long>, b_sizes array<long>"
RANGES = "text_no long, part long, text string, a_from long, a_to long, a_byte long, b_from long, b_to long, b_byte long"
COUNTED = ("block string, doc_id long, text_no long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, entries binary, times binary, "
           "linked array<long>, pairs array<long>, documents array<long>, starts binary, which binary, links binary")


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({f.name: [r.get(f.name) for r in rows] for f in schema}, schema)


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _open(side: tuple[Tokens, Tokens]) -> dict:
    return {"a": side[0].ids, "a_ends": side[0].ends, "b": side[1].ids, "b_ends": side[1].ends}


def _tokens(side: dict) -> tuple[Tokens, Tokens]:
    a, a_ends, b, b_ends = (np.array(side[k], np.int64) for k in ("a", "a_ends", "b", "b_ends"))
    return Tokens(a, a_ends), Tokens(b, b_ends)


def _ranges_of(texts: DataFrame, tokenizers: tuple[str, str], size: int) -> DataFrame:
    """Long texts (text_no, text) in byte ranges, each with where in it both tokenizers begin and end."""
    schema = _arrow(RANGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(*tokenizers)
        for batch in rows_of(batches, 1):
            text = " " + batch.column("text")[0].as_py()
            cuts = [tools.fresh(text, min(at, len(text))) for at in range(0, len(text) + size, size)]
            a_byte = b_byte = 0
            for part, ((a, b), (a_to, b_to)) in enumerate(zip(cuts, cuts[1:])):
                low, high = min(a, b), max(a_to, b_to)
                yield _batch([{"text_no": batch.column("text_no")[0].as_py(), "part": part, "text": text[low:high], "a_from": a - low, "a_to": a_to - low, "a_byte": a_byte,
                               "b_from": b - low, "b_to": b_to - low, "b_byte": b_byte}], schema)
                a_byte, b_byte = a_byte + len(text[a:a_to].encode()), b_byte + len(text[b:b_to].encode())

    return texts.select("text_no", "text").mapInArrow(run, RANGES)


def _fragments_of(ranges: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """Each range as a fragment with its own closed groups; kept is false where the second tokenizer changes the text."""
    made = f"text_no long, part long, kept boolean, closed boolean, head {TOKENS}, tail {TOKENS}, {GROUPS}"
    schema = _arrow(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(*tokenizers)
        for batch in rows_of(batches, 1):
            r = batch.to_pylist()[0]
            a_text, b_text = r["text"][r["a_from"]:r["a_to"]], r["text"][r["b_from"]:r["b_to"]]
            lists, kept = tools.second_lists([b_text] if b_text else [])
            both = tools.first([a_text], r["a_byte"]), tools.second(lists, r["b_byte"])
            piece, groups, _ = cut_groups(*both, r["part"] == 0)
            yield _batch([{"text_no": r["text_no"], "part": r["part"], "kept": all(kept), "closed": piece.closed, "head": _open(piece.head), "tail": _open(piece.tail)} | groups._asdict()], schema)

    return ranges.mapInArrow(run, made)


def _join_tree(fragments: DataFrame, joined: int) -> DataFrame:
    """The groups that close between fragments, by rounds that each join up to `joined` neighbours: text_no, place and the groups."""
    made = f"text_no long, part long, last long, closed boolean, head {TOKENS}, tail {TOKENS}, place long, {GROUPS}"

    schema = _arrow(made)

    def join(rows: pa.Table) -> pa.Table:
        out, whole, last = [], None, 0
        for r in rows.sort_by("part").to_pylist():
            piece = Fragment(r["closed"], _tokens(r["head"]), _tokens(r["tail"]))
            whole, groups = (piece, None) if whole is None else join_fragments(whole, piece)
            if groups and len(groups.a_sizes):
                out.append({"text_no": r["text_no"], "place": 2 * last + 1} | groups._asdict())
            last = r["last"]
        out.append({"text_no": r["text_no"], "part": r["part"] // joined, "last": last, "closed": whole.closed, "head": _open(whole.head), "tail": _open(whole.tail)})
        return pa.Table.from_batches([_batch(out, schema)])

    level = fragments.select("text_no", "part", F.col("part").alias("last"), "closed", "head", "tail")
    found = None
    while True:
        done = keep(level.groupBy("text_no", F.expr(f"part div {joined}")).applyInArrow(join, made), "joined_fragments")
        groups = done.filter("place is not null").select("text_no", "place", "a", "b", "a_sizes", "b_sizes")
        found = groups if found is None else found.unionByName(groups)
        level = done.filter("place is null").select("text_no", "part", "last", "closed", "head", "tail")
        if level.filter("part > 0").isEmpty():
            return found


def _digests(pieces: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """A digest of all groups of each long text, in order, read piece by piece."""
    made = "text_no long, groups_sha256 string"
    schema = _arrow(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, text_no, digest = _tokenizers(*tokenizers).names, None, None
        for batch in rows_of(batches, 1):
            r = batch.to_pylist()[0]
            if r["text_no"] != text_no:
                if digest:
                    yield _batch([{"text_no": text_no, "groups_sha256": digest.hexdigest()}], schema)
                text_no, digest = r["text_no"], hashlib.sha256()
            else:
                digest.update(b";")
            digest.update("".join(Groups(*(np.array(r[k], np.int64) for k in Groups._fields)).texts(names))[:-1].encode())
        if digest:
            yield _batch([{"text_no": text_no, "groups_sha256": digest.hexdigest()}], schema)

    return pieces.repartition("text_no").sortWithinPartitions("text_no", "place").mapInArrow(run, made)


def _count(texts: DataFrame, tokenizers: tuple[str, str], words: int) -> DataFrame:
    """Blocks of texts (doc_id, text) and pieces of long ones (text_no, groups), with the pairs that they link."""
    schema = _arrow(COUNTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(*tokenizers)
        block, number = Block(tools), 0

        def finish() -> Iterator[pa.RecordBatch]:
            rows = list(block.finish(f"{TaskContext.get().partitionId()}-{number}"))
            for i in range(0, len(rows), 1000):
                yield _batch(rows[i:i + 1000], schema)

        for batch in rows_of(batches, 100):
            rows = batch.to_pylist()
            split = [_WORD.split(r["text"]) if r["text"] else [] for r in rows]
            block.add_words(set().union(*split))
            for r, parts in zip(rows, split):
                if r["text_no"] is None:
                    block.add_text(r["text"], parts, {"doc_id": r["doc_id"], "text_no": None})
                else:
                    block.add_groups(Groups(*(np.array(r[k], np.int64) for k in Groups._fields)), {"text_no": r["text_no"]})
            if len(block.index) > words:
                yield from finish()
                block, number = Block(tools), number + 1
        yield from finish()

    return texts.mapInArrow(run, COUNTED)


def align_documents(docs: DataFrame, first: str, second: str, size: int = RANGE, joined: int = JOINED, words: int = WORDS) -> DataFrame:
    """Align the tokens that two tokenizers (files `first` and `second`) give each text of `docs` (doc_id, text).

    Returns per document doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is in the most
    documents of all pairs with that first token, ties included), count_sum (over links: documents that link the
    pair) and groups_sha256 (digest of the groups as `a1,a2|b1;a3|b2`). Texts that are null or empty, or that the
    second tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty digest. Repeated rows count
    as documents of their own. Other columns of `docs` are not read.
    """
    files = (first, second)
    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    long = keep(texts.filter(is_long).withColumn("text_no", F.monotonically_increasing_id()), "long_texts")
    ranges = keep(_ranges_of(long, files, size), "text_ranges")
    fragments = keep(_fragments_of(ranges.repartition("text_no", "part"), files), "fragments")
    changed = fragments.filter("not kept").select("text_no").distinct()
    fragments = fragments.join(changed, "text_no", "left_anti")
    own = fragments.filter(F.size("a_sizes") > 0).select("text_no", (2 * F.col("part")).alias("place"), "a", "b", "a_sizes", "b_sizes")
    pieces = own.unionByName(_join_tree(fragments, joined))
    counted = keep(_count(texts.filter(~is_long).unionByName(pieces, allowMissingColumns=True), files, words), "linked_pairs")

    blocks = counted.filter("pairs is not null")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "x")).select("block", "place", "x.pairs", "x.documents")
    from_long = counted.filter("linked is not null").select("text_no", F.explode("linked").alias("pairs")).distinct().select("pairs", F.lit(1).cast("long").alias("documents"))
    totals = listed.select("pairs", "documents").unionByName(from_long).groupBy("pairs").agg(F.sum("documents").alias("n"))
    most = totals.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("n").alias("most"))
    totals = totals.withColumn("a", F.shiftright("pairs", 32)).join(most, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    known = listed.select("block", "place", "pairs").join(totals, "pairs").select(F.col("block").alias("of_block"), "place", "n", "best")

    def total(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        block = rows[rows.starts.notna()].iloc[0]
        starts, which, links = _unpacked(block.starts), _unpacked(block.which), np.frombuffer(block.links, "<i8")
        weights = np.zeros((len(pairs), 2), np.int64)
        weights[pairs.place] = pairs[["best", "n"]].to_numpy(np.int64)
        each = np.add.reduceat(links[:, None] * weights[which], starts[:-1]) if len(which) else weights
        out = rows[rows.starts.isna()]
        sums = [_unpacked(t) @ each[_unpacked(e)] if len(e) else (0, 0) for e, t in zip(out.entries, out.times)]
        return out[NUMBERED].assign(n_best=[int(x[0]) for x in sums], count_sum=[int(x[1]) for x in sums])

    rows = counted.select("block", *NUMBERED, "entries", "times", "starts", "which", "links")
    result = "doc_id long, text_no long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    summed = keep(rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(total, result), "aligned_texts")
    columns = ["doc_id", *SUMS, "groups_sha256"]
    parts = summed.filter("text_no is not null").groupBy("text_no").agg(*(F.sum(c).alias(c) for c in SUMS)).join(_digests(pieces, files), "text_no")
    whole = long.select("doc_id", "text_no").join(parts, "text_no", "left").na.fill(0, SUMS).na.fill("", ["groups_sha256"])
    return summed.filter("text_no is null").select(columns).unionByName(whole.select(columns))


NUMBERED = ["doc_id", "text_no", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table, by the tokenizer files in the folder that TOKENIZER_DIR names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(tokenizers, FIRST_TOKENIZER), os.path.join(tokenizers, SECOND_TOKENIZER))
