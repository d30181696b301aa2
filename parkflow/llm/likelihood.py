"""How likely a language model finds each document of a corpus, next to plain word frequencies.

The model (`recurrent`) knows the most frequent words by name and the others by groups that share their
first letters; within a group a word has its share of the group's count. It is trained where the data
are: each task trains on its part of the text, and the results are averaged, several times over.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm import recurrent
from parkflow.llm.common import as_bytes, keep, read_table, rows_of, words_of

HELD_OUT = 10
#: Words the model knows by name, groups of other words, and words whose counts every task has at hand.
NAMED = 2000
GROUPS = 64
LISTED = 200_000
SMOOTHING = 0.1
#: The model trains on all training text in ROUNDS averaged rounds, to which the documents are dealt out.
ROUNDS = 3
#: Stands for the end of a document among the words; no word holds a blank.
END = " "
_COUNTED_AT_ONCE = 300_000
#: Models are averaged in slices of so many numbers, so that no task holds all models.
_SLICE = 8192


def _held_out(part: int) -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % part == 0, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """Count of each token (word, n) in `docs`: its lower-cased words, and END once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in rows_of(batches, 500):
            for text in as_bytes(batch.column("text")):
                counts.update(words_of(text))
            counts[END.encode()] += batch.num_rows
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Numbers for tokens, and what their counts say about them. Named tokens come first, then the groups."""

    def __init__(self, listed: pd.DataFrame, groups: pd.DataFrame, total: int, distinct: int):
        self.words = {w.encode(): i for i, w in enumerate(listed.word)}
        count, group = listed.n.to_numpy(float), listed.group.to_numpy()
        named = min(NAMED, len(listed))
        sizes = np.zeros((2, GROUPS))
        sizes[:, groups.group] = groups.n, groups.words
        np.subtract.at(sizes[0], group[:named], count[:named])
        np.subtract.at(sizes[1], group[:named], 1)
        weights = np.append(count[:named], sizes[0])
        by_count = np.argsort(-weights, kind="stable")
        place = np.argsort(by_count)
        self.counts = weights[by_count]
        self.group_token = place[named:].astype(np.int32)
        self.token = np.append(place[:named], self.group_token[group[named:]]).astype(np.int32)
        self.everywhere = math.log10(total + SMOOTHING * (distinct + 1))
        self.in_group = np.log10(np.maximum(sizes[0], 0) + SMOOTHING * (np.maximum(sizes[1], 0) + 1))
        self.log_count = np.log10(count + SMOOTHING)
        self.share = np.append(np.zeros(named), self.log_count[named:] - self.in_group[group[named:]])
        self.end = int(self.token[self.words[END.encode()]]) if len(listed) else int(self.group_token[0])

    @staticmethod
    def group(word: bytes) -> int:
        return zlib.crc32(word[:2]) % GROUPS

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Token numbers of a text with its end, the list places of its listed words, and its other words."""
        words = words_of(text)
        words.append(END.encode())
        places = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        other = np.flatnonzero(places < 0)
        tokens = self.token[places] if len(self.token) else np.full(len(words), self.end, np.int32)
        rare = [words[i] for i in other.tolist()]
        tokens[other] = self.group_token[[self.group(w) for w in rare]] if rare else 0
        if not len(self.token):
            tokens[-1] = self.end
        return tokens, places[places >= 0], rare


def make_lexicon(counts: DataFrame) -> Lexicon:
    """The lexicon of a table of counts; LISTED words and GROUPS sums come to the driver, whatever the corpus size."""
    group = (F.crc32(F.substring(F.col("word").cast("binary"), 1, 2)) % GROUPS).cast("int")
    grouped = counts.withColumn("group", group)
    listed = grouped.orderBy(F.desc("n"), "word").limit(LISTED).toPandas()
    end = counts.filter(F.col("word") == END).withColumn("group", group).toPandas()
    listed = pd.concat([end, listed[listed.word != END]], ignore_index=True)  # the end is always named
    groups = grouped.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    return Lexicon(listed, groups, int(groups.n.sum()), int(groups.words.sum()))


def train_model(docs: DataFrame, lexicon: Lexicon, tokens: int) -> tuple[dict[str, np.ndarray], int]:
    """A model trained on all of `docs`, which have so many `tokens`, and how many tokens it was shown.

    Each partition trains the model on its own text, and the results are averaged by the text they have seen.
    """
    model, cuts = recurrent.new_model(lexicon.counts), recurrent.token_classes(lexicon.counts)
    shown = 0
    for number in range(ROUNDS if tokens else 0):
        rows = docs.filter(F.pmod(F.xxhash64(F.lit("train"), "doc_id", "text"), F.lit(ROUNDS)) == number)

        def run(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray] = model) -> Iterator[pa.RecordBatch]:
            seen = 0
            for batch in rows_of(batches, 2000):
                text = np.concatenate([lexicon.read(t)[0] for t in as_bytes(batch.column("text"))]) if batch.num_rows else []
                if len(text):
                    model = recurrent.train(model, cuts, text, lexicon.end)
                    seen += len(text)
            if seen:
                values = np.concatenate([v.ravel() for v in model.values()]) * np.float32(seen)
                slices = [values[at:at + _SLICE] for at in range(0, len(values), _SLICE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([seen] * len(slices), pa.int64()), pa.array(slices, pa.list_(pa.float32()))], ["slice", "seen", "values"])

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros(len(parts["values"].iloc[0]))
            for values in parts["values"]:
                total += values
            return pd.DataFrame({"slice": parts["slice"].iloc[:1], "seen": [parts.seen.sum()], "values": [total / parts.seen.sum()]})

        trained = (rows.select("text").mapInArrow(run, "slice int, seen long, values array<float>")
                   .groupBy("slice").applyInPandas(add, "slice int, seen long, values array<double>").collect())  # one model
        if trained:
            values = np.concatenate([r["values"] for r in sorted(trained, key=lambda r: r["slice"])]).astype(np.float32)
            ends = np.cumsum([v.size for v in model.values()])
            model = {k: part.reshape(v.shape) for (k, v), part in zip(model.items(), np.split(values, ends[:-1]), strict=True)}
            shown += trained[0].seen
    return model, shown


def score_documents(docs: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """The log10 probability of each whole text of `docs` (doc_id, text) by word frequencies and by the model.

    Both learn from the documents whose crc32(doc_id) is not divisible by `held_out`. Returns doc_id,
    held_out, n_tokens (words and the end), n_known (those seen in training), train_tokens, base_score
    and score, one row per row of `docs`. Null and empty texts are an end alone. A row without doc_id is
    trained on. Nothing to train on gives every token the same small share.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    learned = docs.filter(~_held_out(held_out))
    counts = keep(word_counts(learned), "word_counts").filter("n > 0")
    total = counts.agg(F.sum("n")).first()[0] or 0
    lexicon = make_lexicon(counts)
    (model, _), cuts = train_model(learned, lexicon, total), recurrent.token_classes(lexicon.counts)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_hash", "n_tokens", "n_known", "base", "score", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 4000):
            texts, rows = [], []
            for text in as_bytes(batch.column("text")):
                tokens, places, rare = lexicon.read(text)
                texts.append(tokens)
                rows.append((len(tokens), len(places), lexicon.log_count[places].sum() - len(tokens) * lexicon.everywhere,
                             lexicon.share[places].sum() - sum(lexicon.in_group[lexicon.group(w)] for w in rare), rare))
            size, known, base, share, rare = zip(*rows, strict=True)
            likely = recurrent.score(model, cuts, texts, lexicon.end) / math.log(10) + np.array(share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(size, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                                              pa.array(likely), pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))], names)

    scored = docs.withColumn("text_hash", F.xxhash64("text")).select("doc_id", "text_hash", "text").mapInArrow(
        run, f"doc_id {id_type}, text_hash long, n_tokens long, n_known long, base double, score double, rare array<string>")
    scored = keep(scored, "likelihoods")
    # Words outside the list: their counts come by a join. Rows that repeat a document share its sums.
    rare = scored.filter(F.size("rare") > 0).dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", F.explode("rare").alias("word"))
    rare = (rare.join(counts, "word", "left").groupBy("doc_id", "text_hash")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count("n").alias("more_known"))
            .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))
    joined = scored.drop("rare").join(rare, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    more = F.coalesce("more", F.lit(0.0))
    return joined.select("doc_id", _held_out(held_out).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def run_document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every text of the whole documents table."""
    return score_documents(read_table(spark, folder, "documents"))
