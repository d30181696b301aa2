"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their whole TF-IDF vectors. The terms are words, and beginnings of
words, since insults are inflected and joined with others. A term that tells toxic from clean examples
weighs more, by how clearly it does; none is left out. The nearest examples are found exactly with an
inverted index in blocks of like examples: each block knows the greatest weight of its terms, and blocks
that can't reach the nearest found so far stay closed. Each neighbour votes with a power of its cosine, so
that a near-copy outweighs chance likeness, next to the share of toxic labels as a standing vote. What the
other examples say of each example then shows how far votes can be trusted, and turns them into scores.
"""

from __future__ import annotations

import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import MadeByWorkers, as_bytes, keep, read_table, rows_of

#: At most this many labelled documents of each class serve as examples, drawn by a hash of the doc_id.
EXAMPLES = 4000
#: A term weighs this part of its log-likelihood ratio between the classes times its TF-IDF weight, and never less than that weight.
TELLING = 1 / 12
PREFIXES = (3, 4, 5, 6, 7)
NEIGHBOURS = 15
VOTE_POWER = 4
PRIOR_VOTES = 0.5
#: How firmly scores hold to the plain votes: as much as some tens of examples that confirm them.
TRUST = 20.0
#: Examples in a block of the index.
BLOCK = 64
#: Terms in this share of the examples or more have their block's greatest weight kept; this only changes the speed.
FREQUENT = 0.04
HELD_OUT = 5
_MEMO = 300_000
_PUNCTUATION = string.punctuation.encode()
#: Numbers for terms that no example has. They only add to the length of a text's vector.
_OTHERS = 1 << 20


def _strip(words: list[bytes]) -> list[str]:
    """Words without punctuation around them."""
    return [word.strip(_PUNCTUATION).decode() for word in words]


def _prefix_keys(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the beginnings of `texts` in the lengths of `PREFIXES`, and which of them are there."""
    digest = xxhash.xxh64_intdigest
    there = np.fromiter(map(len, texts), np.int64, len(texts))[:, None] >= np.array(PREFIXES)
    keys = np.zeros(there.shape, np.uint64)
    for column, n in enumerate(PREFIXES):
        keys[there[:, column], column] = [digest(text[:n] + "*") for text in texts if len(text) >= n]
    return keys.view(np.int64), there


def term_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes that stand for the terms of words, so that no task needs a list of texts, and which of them are there.

    Each row has the word itself, without punctuation around it, and its beginnings of the lengths in `PREFIXES`.
    """
    texts = _strip(words)
    keys, there = _prefix_keys(texts)
    own = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64).view(np.int64)
    return np.column_stack([own, keys]), np.column_stack([np.array([text != "" for text in texts], bool), there])


class Terms:
    """Counts the terms of texts. `keys` are the known terms in order, `numbers` theirs; all others come after them."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        self._keys, self._numbers, self.known = keys, numbers.astype(np.int32), len(keys)
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = defaultdict(count().__next__)  # a new word gets the next place
        self._terms = array("i")  # numbers of each word's terms, filled up with -1
        self._starts: dict[str, int] = {}
        self._start_terms = array("i")  # the same for what words begin with, which many of them share

    def _number(self, keys: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Numbers of the terms with these hashes, -1 where there is none."""
        terms, keys = np.full(keys.shape, -1, np.int32), keys[there]
        order = np.argsort(keys)  # a search in order is much faster
        keys = keys[order]
        numbers = (self.known + (keys & (_OTHERS - 1))).astype(np.int32)
        if self.known:
            found = np.minimum(np.searchsorted(self._keys, keys), self.known - 1)
            numbers = np.where(self._keys[found] == keys, self._numbers[found], numbers)
        terms.ravel()[np.flatnonzero(there)[order]] = numbers
        return terms

    def _add(self, words: list[bytes]) -> None:
        """Numbers the terms of new words."""
        texts, longest = _strip(words), max(PREFIXES)
        starts = [text[:longest] for text in texts]
        new = list(set(starts).difference(self._starts))
        if new:
            self._starts.update(zip(new, range(len(self._starts), len(self._starts) + len(new)), strict=True))
            self._start_terms.frombytes(self._number(*_prefix_keys(new)).tobytes())
        own = np.array(list(map(xxhash.xxh64_intdigest, texts)), np.uint64).view(np.int64)
        terms = np.empty((len(texts), 1 + len(PREFIXES)), np.int32)
        terms[:, 0] = self._number(own, np.fromiter(map(bool, texts), bool, len(texts)))
        places = np.fromiter(map(self._starts.__getitem__, starts), np.int64, len(starts))
        terms[:, 1:] = np.frombuffer(self._start_terms, np.int32).reshape(-1, len(PREFIXES))[places]
        self._terms.frombytes(terms.tobytes())

    def _look_up(self, texts: list[bytes], once: bool) -> tuple[np.ndarray, np.ndarray]:
        """Text number and terms of each word, or with `once` of each different word of a text."""
        if len(self._places) > _MEMO:
            self._forget()
        before, places, sizes = len(self._places), [], []
        for text in texts:
            words = text.lower().split()
            places.append(np.fromiter(map(self._places.__getitem__, set(words) if once else words), np.int32))
            sizes.append(len(places[-1]))
        if len(self._places) > before:
            self._add(list(islice(reversed(self._places), len(self._places) - before))[::-1])
        terms = np.frombuffer(self._terms, np.int32).reshape(-1, 1 + len(PREFIXES))[np.concatenate(places)]
        return np.repeat(np.arange(len(texts)), sizes), terms

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term number and count of each term in each text, sorted by text and term."""
        text, terms = self._look_up(texts, once=False)
        span = self.known + _OTHERS
        keys, counts = np.unique((text[:, None] * span + terms)[terms >= 0], return_counts=True)
        return keys // span, keys % span, counts

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """In how many of `texts` each known term occurs."""
        text, terms = self._look_up(texts, once=True)
        keys = np.sort((text[:, None] * self.known + terms)[(terms >= 0) & (terms < self.known)])
        return np.bincount(keys[np.diff(keys, prepend=-1) > 0] % self.known, minlength=self.known)


def weighted(texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The weights of counted terms, so that the vector of each text has length 1; the last of `weight` is for unknown terms."""
    weights = (1 + np.log(counts)) * weight[np.minimum(terms, len(weight) - 1)]
    return (weights / np.sqrt(np.bincount(texts, weights * weights))[texts]).astype(np.float32)


def order_by_likeness(vectors: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """An order of the rows that puts like ones together, by halving them along their main direction until `block` are left."""
    done, open_parts = [], [np.arange(len(vectors))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= block:
            done.append(part)
            continue
        rows = vectors[part] - vectors[part].mean(axis=0)
        direction = rows[np.argmax(np.einsum("ij,ij->i", rows, rows))]
        for _ in range(6):
            direction = (rows @ direction) @ rows
            direction /= np.linalg.norm(direction) or 1.0
        part = part[np.argsort(rows @ direction, kind="stable")]
        half = (len(part) // block + 1) // 2 * block
        open_parts += [part[half:], part[:half]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


class Index:
    """An inverted index of vectors, for the nearest by cosine. Terms are numbered by falling frequency.

    Vectors stand in blocks. Rare terms are looked up in their postings; of the frequent terms, each block
    keeps the greatest weights, which bound what they can add to any cosine in it.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, size: np.ndarray, count: int):
        """Row and weight of each entry of `count` vectors, in the order of terms; `size` is how many entries each term has."""
        self._start, self._known, self._count = np.append(0, np.cumsum(size)), len(size), count
        self._frequent = int(np.count_nonzero(size >= max(1, FREQUENT * count)))
        self._blocks = np.arange(0, count, BLOCK)
        first = int(self._start[self._frequent])
        # Frequent terms by block, as places in its matrix: with most of a matrix empty, this takes far less memory than all matrices.
        block = rows[:first] // BLOCK
        order = np.argsort(block, kind="stable")
        self._ends = np.append(0, np.cumsum(np.bincount(block, minlength=len(self._blocks))))
        places = rows[:first] % BLOCK * np.int32(self._frequent)
        places += np.repeat(np.arange(self._frequent, dtype=np.int32), size[:self._frequent])
        self._places, self._filled = places[order], weights[:first][order]
        self._greatest = np.zeros((self._frequent, len(self._blocks)), np.float32)
        for block in range(len(self._blocks)):
            self._greatest[:, block] = self._matrix(block).max(axis=0)
        self._start = self._start - first
        self._postings = np.empty(len(rows) - first, [("row", np.int32), ("weight", np.float32)])  # of rare terms
        self._postings["row"], self._postings["weight"] = rows[first:], weights[first:]

    def _matrix(self, block: int) -> np.ndarray:
        """Weights of the frequent terms (columns) in the vectors of a block (rows)."""
        matrix, part = np.zeros((min(BLOCK, self._count - block * BLOCK), self._frequent), np.float32), slice(self._ends[block], self._ends[block + 1])
        matrix.ravel()[self._places[part]] = self._filled[part]
        return matrix

    def _rare(self, texts: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        """What rare terms add to the cosines of `count` texts with all vectors."""
        found = np.zeros((count, self._count), np.float32)
        starts, sizes, ends = self._start[terms], self._start[terms + 1] - self._start[terms], np.searchsorted(texts, np.arange(count + 1))
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            size = sizes[a:b]
            places = np.repeat(starts[a:b] - (np.cumsum(size) - size), size)
            if len(places):
                places += np.arange(len(places))
                postings = self._postings.take(places, mode="clip")  # none is outside, and this is the quickest way
                found[i] = np.bincount(postings["row"], postings["weight"] * np.repeat(weights[a:b], size), self._count)
        return found

    def cosines(self, texts: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int, nearest: int) -> np.ndarray:
        """Cosines of `count` texts (rows) with all vectors (columns), exact for the `nearest` greatest of each text and never too high."""
        frequent, rare = terms < self._frequent, (terms >= self._frequent) & (terms < self._known)
        cosines = self._rare(texts[rare], terms[rare], weights[rare], count)
        if not self._count:
            return cosines
        vectors = np.zeros((count, self._frequent), np.float32)
        vectors[texts[frequent], terms[frequent]] = weights[frequent]
        bounds = np.maximum.reduceat(cosines, self._blocks, axis=1) + vectors @ self._greatest
        first = bounds >= bounds.max(axis=1, keepdims=True)
        self._open(cosines, vectors, first)
        if self._count > nearest:
            least = np.partition(cosines, -nearest, axis=1)[:, -nearest, None]
            self._open(cosines, vectors, ~first & (bounds >= least - 2e-5))
        else:
            self._open(cosines, vectors, ~first)
        return cosines

    def _open(self, cosines: np.ndarray, vectors: np.ndarray, which: np.ndarray) -> None:
        """Adds what frequent terms contribute, for the blocks that `which` marks for each text."""
        for block in np.flatnonzero(which.any(axis=0)).tolist():
            texts, part = np.flatnonzero(which[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            cosines[texts, part] += vectors[texts] @ self._matrix(block).T


def nearest(cosines: np.ndarray, count: int, order: np.ndarray) -> np.ndarray:
    """The examples with the `count` highest cosines above zero, highest first, ties by `order`."""
    least = np.partition(cosines, -count)[-count] if len(cosines) > count else 0.0
    found = np.flatnonzero(cosines >= max(least - 1e-5, 1e-6))
    return found[np.lexsort((order[found], -cosines[found].round(5)))][:count]


def fit_trust(votes: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn the log-odds of votes into those of toxic labels.

    A logistic fit by Newton steps; `share` is how many labels each example stands for. It is held to
    slope 1 and shift 0, the votes as they are, so that a handful of examples can't bend the scores.
    """
    x = np.stack([log_odds(votes), np.ones(len(votes))], axis=1)
    start = fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ fit)))
        slope = x.T @ (share * (toxic - p)) - TRUST * (fit - start)
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + TRUST * np.eye(2), slope)
        fit = fit + step * min(1.0, 1 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return max(float(fit[0]), 0.1), float(fit[1])


def log_odds(votes: np.ndarray) -> np.ndarray:
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    return np.log(votes / (1 - votes))


def _is_held_out(part: int) -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % part == 0, F.lit(False))


def _ratio(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term's documents in the two classes against an even spread."""
    share = (toxic + clean) / max(1, all_toxic + all_clean)
    part = lambda n, expected: n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * (part(toxic, share * all_toxic) + part(clean, share * all_clean)
                + part(all_toxic - toxic, (1 - share) * all_toxic) + part(all_clean - clean, (1 - share) * all_clean))


def _count_example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches, 100):
        terms, counts = [], []
        for text in as_bytes(batch.column("text")):
            keys, there = term_keys(text.lower().split())
            found, n = np.unique(keys[there], return_counts=True)
            terms.append(found)
            counts.append(n.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(terms, pa.list_(pa.int64())),
                                          pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "toxic", "terms", "counts"])


def score_documents(docs: DataFrame, labels: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """A toxicity score for each of `docs` (doc_id, text), learned from `labels` (doc_id, toxic).

    Labels of documents whose crc32(doc_id) is divisible by `held_out` are not used; a document with
    several labels counts as toxic if one says so, null labels are left out. Of several texts with the
    same doc_id, the first in order is the example. Returns doc (a struct of all columns of `docs`), score
    (0 to 1) and evidence, the nearest examples with doc_id, toxic and cosine. A text that shares no term
    with any example, as null and empty ones do, is scored by the share of toxic labels alone. Without
    labels all scores are 0.
    """
    labels = (labels.filter("toxic is not null and doc_id is not null").filter(~_is_held_out(held_out))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = [labels.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for c in (0, 1)]
    drawn = drawn[0].unionByName(drawn[1])  # 2 * EXAMPLES rows at most
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.first("toxic").alias("toxic"), F.min("text").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    examples = keep(texts.mapInArrow(_count_example_terms, f"doc_id {id_type}, toxic int, terms array<long>, counts array<int>"), "toxicity_examples")

    by_class = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    found = (examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow().sort_by("term"))
    keys, having, in_toxic = (found[c].to_numpy() for c in ("term", "n", "toxic"))
    numbers = np.argsort(np.argsort(-having, kind="stable")).astype(np.int32)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, documents = Terms(keys, numbers), np.zeros(len(keys) + 1, np.int64)
        for batch in rows_of(batches, 250):
            documents[:-1] += count.documents(as_bytes(batch.column("text")))
            documents[-1] += batch.num_rows
        some = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(documents[some])], ["term", "n"])

    del found
    documents = np.zeros(len(keys) + 1)
    if len(keys):
        found = docs.select("text").mapInArrow(count_documents, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        documents[found["term"].to_numpy()] = found["n"].to_numpy()
    all_documents, documents[-1] = documents[-1], 1  # a term that no example has is taken for one of a single document
    telling = np.ones(len(keys) + 1)
    telling[numbers] = np.maximum(1, TELLING * _ratio(in_toxic, having - in_toxic, by_class.get(1, 0), by_class.get(0, 0)))
    weight = (np.log((1 + all_documents) / (1 + documents)) + 1) * telling

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, weights = [], []
            for row, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
                number = numbers[np.searchsorted(keys, row.values.to_numpy())]
                terms.append(number.tobytes())
                weights.append(weighted(np.zeros(len(number), np.int64), number, counts.values.to_numpy(), weight).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(terms, pa.binary()), pa.array(weights, pa.binary())],
                                             ["doc_id", "toxic", "terms", "weights"])

    vectors = examples.mapInArrow(weigh, f"doc_id {id_type}, toxic int, terms binary, weights binary").toArrow().sort_by("doc_id")
    who, vectors = vectors.select(["doc_id", "toxic"]), [vectors.select(["terms", "weights"])]
    entries, order = _make_entries(vectors.pop(), len(keys))  # which holds them alone, and so can free them
    index = docs.sparkSession.sparkContext.broadcast(MadeByWorkers(Index, *entries, len(order)))  # of 2 * EXAMPLES vectors at most
    ids, toxic = [who["doc_id"][i].as_py() for i in order.tolist()], who["toxic"].to_numpy()[order].astype(int)
    del entries
    # The drawn examples stand for all labels of their class.
    stand_for = np.array([totals.get(c, 0) / max(1, min(EXAMPLES, totals.get(c, 0))) for c in (0, 1)])
    share = stand_for[toxic] / (stand_for[1] or 1)
    everywhere = totals.get(1, 0) / max(1, sum(totals.values()))

    def vote(near: np.ndarray, cosines: np.ndarray) -> float:
        votes = cosines[near].astype(float) ** VOTE_POWER * share[near]
        return float((votes @ toxic[near] + PRIOR_VOTES * everywhere) / (votes.sum() + PRIOR_VOTES))

    def judge_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the other examples say of each."""
        place = {i: n for n, i in enumerate(ids)}
        for batch in rows_of(batches, 250):
            rows = [row.values.to_numpy() for row in batch.column("terms")]
            text, term = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), numbers[np.searchsorted(keys, np.concatenate(rows))]
            weights = weighted(text, term, np.concatenate([c.values.to_numpy() for c in batch.column("counts")]), weight) if len(term) else np.zeros(0, np.float32)
            votes, own = [], [place[i] for i in batch.column("doc_id").to_pylist()]
            for i, cosines in zip(own, index.value.cosines(text, term, weights, len(rows), NEIGHBOURS + 1), strict=True):
                near = nearest(cosines, NEIGHBOURS + 1, order)
                votes.append(vote(near[near != i][:NEIGHBOURS], cosines))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(votes, pa.float64())], ["example", "votes"])

    judged = examples.mapInArrow(judge_examples, "example int, votes double").toArrow().sort_by("example")
    slope, shift = fit_trust(judged["votes"].to_numpy(), toxic, stand_for[toxic]) if 0 < everywhere < 1 else (1.0, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Terms(keys, numbers)
        for batch in rows_of(batches, 500):
            votes, evidence = [], []
            doc = batch.column("doc")
            text, term, n = count(as_bytes(doc.field("text")))
            for cosines in index.value.cosines(text, term, weighted(text, term, n, weight), batch.num_rows, NEIGHBOURS):
                near = nearest(cosines, NEIGHBOURS, order)
                votes.append(vote(near, cosines))
                evidence.append([{"doc_id": ids[i], "toxic": int(toxic[i]), "cosine": float(cosines[i])} for i in near[:3].tolist()])
            scores = 1 / (1 + np.exp(-(slope * log_odds(np.array(votes)) + shift))) if 0 < everywhere < 1 else np.array(votes)
            kind = pa.list_(pa.struct([("doc_id", doc.field("doc_id").type), ("toxic", pa.int32()), ("cosine", pa.float64())]))
            yield pa.RecordBatch.from_arrays([doc, pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc", "score", "evidence"])

    packed = docs.select(F.struct("*").alias("doc"))
    nothing = packed.select("doc", F.lit(0.0).alias("score"), F.lit(None).cast(f"array<struct<doc_id:{id_type},toxic:int,cosine:double>>").alias("evidence"))
    return packed.mapInArrow(score, nothing.schema)


def _make_entries(vectors: pa.Table, known: int) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """The entries that `Index` takes, and the row of `vectors` at each of its places."""
    terms = [np.frombuffer(t.as_buffer(), np.int32) for t in vectors["terms"]]
    weights = [np.frombuffer(w.as_buffer(), np.float32) for w in vectors["weights"]]
    frequent = np.zeros((len(terms), min(known, 1000)), np.float32)
    for row, t, w in zip(frequent, terms, weights, strict=True):
        row[t[t < len(row)]] = w[t < len(row)]
    order = order_by_likeness(frequent)
    del frequent
    if not len(order):
        return (np.zeros(0, np.uint16), np.zeros(0, np.float32), np.zeros(known, np.int32)), order
    rows = np.repeat(np.arange(len(order), dtype=np.min_scalar_type(len(order))), [len(terms[i]) for i in order])
    terms, weights = np.concatenate([terms[i] for i in order]), np.concatenate([weights[i] for i in order])
    del vectors, row, t, w
    size = np.bincount(terms, minlength=known).astype(np.int32)
    by_term, ends = (np.empty_like(rows), np.empty_like(weights)), np.append(0, np.cumsum(size))
    done = 0
    while done < known:  # some terms at a time, since the order of all entries takes more memory than they do
        until = max(done + 1, int(np.searchsorted(ends, ends[done] + len(terms) // 8, "right")) - 1)
        some = np.flatnonzero((terms >= done) & (terms < until))
        some = some[np.argsort(terms[some], kind="stable")]
        for to, values in zip(by_term, (rows, weights), strict=True):
            to[ends[done]:ends[until]] = values[some]
        done = until
    return (*by_term, size), order


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that score 0.5 or more; all columns stay."""
    return score_documents(docs, labels).filter("score < 0.5").select("doc.*")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from the labels table."""
    scored = score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return scored.select("doc.doc_id", "score").select("doc_id", _is_held_out(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
