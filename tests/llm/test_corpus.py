"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small rows made up for the tests."""

import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from parkflow.llm import likelihood, mixing, orderhash, packing, recurrent, repeats, simhash, suffixsort, toxicity, urls, vectors, warc
from parkflow.llm.common import MadeByWorkers

DOCS = "doc_id long, text string, source string, position int, component_id int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)


def texts(count=60, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh é", k=draw.randint(1, 7))).strip() for _ in range(300)]
    shared = " ".join(draw.choices(words, k=150))
    made = [" ".join(draw.choices(words, k=draw.randint(0, 200))) for _ in range(count)]
    made[3:6] = [f"{t[:draw.randint(0, 99)]} {shared} {t[:50]}" for t in made[3:6]]
    return [*made, made[0], made[0], None, "", " \t\n", "x", "x" * 30_000, "ab" * 3_000]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "a", "b", "ü"][i % 4], 1, 2) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_its_targets(docs, empty, rows):
    sized = lambda d: d.select("doc_id", "source", mixing.word_count().alias("size"))
    got = mixing.taken_words(sized(docs), block_words=64).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    by = got.fillna({"source": "-"}).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 1).all() and abs(by.target.sum() - got["size"].sum()) < 1
    assert mixing.taken_words(sized(empty)).isEmpty()
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(empty).isEmpty()


def test_simhash_groups_equal_all_pairs(docs, empty, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(empty).isEmpty()


def test_golay_indices_meet_one_and_two_bits_apart():
    draw = np.random.default_rng(0)
    a = draw.integers(0, 1 << 23, 20_000)
    for bits in ((3,), (0, 22), (7, 8)):
        near = simhash.codeword_indices(a)[:, :, None] == simhash.codeword_indices(a ^ sum(1 << b for b in bits))[:, None]
        assert near.any(axis=(1, 2)).all()


@pytest.mark.parametrize("short", [0, 1 << 20])
def test_suffixes_are_in_order(monkeypatch, short):
    monkeypatch.setattr(suffixsort, "SHORT", short)
    draw = random.Random(2)
    for _ in range(60):
        text = [draw.randint(1, 3) for _ in range(draw.randint(0, 50))] * draw.choice([1, 3]) + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        shared = [0] + [min(6, next(k for k in range(99) if text[a:][k:k + 1] != text[b:][k:k + 1] or k > 6)) for a, b in zip(order, order[1:])]
        got, prefixes = suffixsort.sort_suffixes(np.array(text, np.uint16), 6)
        assert got.tolist() == order and prefixes.tolist() == shared


@pytest.mark.parametrize("crowded", [1, 2000])
def test_repeats_equal_a_count_of_every_window(docs, empty, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    data = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(t[i:i + 400] for t in data.values() for i in range(len(t) - 399))
    expected = {}
    for key, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        expected[key] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert {r.id: bytes(r.kept) for r in repeats.cut_repeats(docs).select("doc.doc_id", "kept").toDF("id", "kept").collect()} == expected
    assert repeats.drop_repeats(docs).columns == docs.columns and repeats.drop_repeats(empty).isEmpty()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_packed_sequences_are_full_and_whole(docs, empty, rows):
    from tokenizers import Tokenizer

    got = packing.pack_documents(docs, TOKENIZER, 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.sum()
    assert (ends <= 256).all() and (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    # No two pieces of more than half a sequence fit together.
    assert len(ends) <= max(-(-got.length.sum() // 256), (got.length > 128).sum()) + 1
    encode = Tokenizer.from_file(TOKENIZER).encode
    for key, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encode(rows[key][1] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert packing.pack_documents(empty, TOKENIZER).isEmpty()


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((40, 16))
    many = np.concatenate([base, base + draw.standard_normal((40, 16)) * 0.1, base[:5]])
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, []]
    data = [(i, v) for i, v in enumerate([*many.tolist(), *odd])]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), leaf=10).collect()}
    unit = many / np.linalg.norm(many, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(many))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(many), len(data)))


def test_fingerprints_follow_edits(docs, empty, rows):
    got = {r.doc_id: r for r in orderhash.compare_with_next(docs, 4).collect()}
    assert len(got) == len(rows) and got[0].fingerprint == got[60].fingerprint == got[61].fingerprint
    long = [r for r in got.values() if 300 < r.n_chars < 20_000 and r.doc_id < 60]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long])
    assert orderhash.compare_with_next(empty).isEmpty()


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/\n é%41", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://b", "x" * 200_000), (5, "http://c", "")]
    path = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", archive_bytes=1000)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert [(got[i].url, got[i].record_type, got[i].refers_to) for i in range(1, 6)] == [
        (pages[0][1], "revisit", 2), (None, "response", None), ("http://b", "revisit", 5), ("http://b", "response", None), ("http://c", "response", None)]
    assert bytes(got[4].payload).decode() == pages[3][2] and got[1].payload_bytes == 9
    with pytest.raises(ValueError, match="header says"):
        warc.read_record(warc.write_record(1, None, b"abc", warc.payload_digest(b"abc"), None, False)[:-5] + b"\r\n\r\n")


def test_urls_follow_rules_then_the_list(spark):
    cases = {None: "allow", "no scheme": "allow", "http://A.example.ORG/es/1": "block", "http://example.org/de": "allow", "http://x.com/de/": "block",
             "https://www.bad.net/p/?utm_source=1#top": "block", "http://bad.net/other": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.net/p",)], "url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, listed).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(pages, listed.limit(0)).count() == len(cases)


def test_toxic_examples_are_found_again(spark, empty):
    draw = random.Random(5)
    data = [(i, " ".join(draw.choices("red green blue tree house road".split(), k=40) + ["vileness"] * (2 * (i % 4 == 0))), None, 1, 2) for i in range(300)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 == 0)) for r in data] + [(None, 1), (7, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*data, (999, None, None, 1, 2)], DOCS)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).select("doc.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300)) and scores[999] < 0.5
    assert toxicity.score_documents(empty, labels).isEmpty() and toxicity.score_documents(docs, labels.limit(0)).count() == 301


def test_block_index_finds_the_nearest_vectors():
    """Whatever blocks stay closed, the nearest and their cosines are those of a full comparison."""
    rng = np.random.default_rng(3)
    kinds = rng.random((6, 300)) ** 12  # six kinds of vectors, so that blocks of like ones differ
    dense = (kinds[rng.integers(0, 6, 900)] * (rng.random((900, 300)) < 0.3)).astype(np.float32)
    dense[5], dense[7] = 0, dense[6]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    dense = dense[:, np.argsort(-(dense > 0).sum(axis=0), kind="stable")]
    examples, asked = dense[:700], dense[650:]
    examples = examples[toxicity.order_by_likeness(examples)]
    terms, rows = np.nonzero(examples.T)
    index = toxicity.Index(rows, examples[rows, terms], np.bincount(terms, minlength=300), len(examples))
    opened, add = [], index._open
    index._open = lambda cosines, vectors, which: (opened.append(which.mean()), add(cosines, vectors, which))
    texts, found = np.nonzero(asked)
    got, exact = index.cosines(texts, found, asked[texts, found], len(asked), 15), asked @ examples.T
    assert np.allclose(np.sort(got, axis=1)[:, -15:], np.sort(exact, axis=1)[:, -15:], atol=1e-5) and (got <= exact + 1e-5).all()
    assert sum(opened) < 0.9


def test_trust_follows_the_labels_and_holds_to_the_votes_when_few():
    rng = np.random.default_rng(4)
    truth = rng.random(20000)
    toxic = (rng.random(20000) < truth).astype(int)
    timid = 1 / (1 + np.exp(-(toxicity.log_odds(truth) / 2 - 1)))  # the same order, but the wrong chances
    slope, shift = toxicity.fit_trust(timid, toxic, np.ones(20000))
    assert abs(slope - 2) < 0.1 and abs(shift - 2) < 0.15
    slope, shift = toxicity.fit_trust(np.array([0.2, 0.7]), np.array([1, 0]), np.ones(2))
    assert abs(slope - 1) < 0.2 and abs(shift) < 0.2


def test_copy_of_a_toxic_example_is_toxic_whatever_its_words(spark):
    draw = random.Random(6)
    text = lambda i: " ".join(f"{draw.choice('abcdefgh')}{draw.randrange(400)}" for _ in range(60)) + f" only{i}"
    data = [(i, text(i)) for i in range(1, 200)]
    toxic = next(i for i, _ in data if zlib.crc32(str(i).encode()) % toxicity.HELD_OUT)  # the only toxic example, so no word of it is frequent in such
    docs = spark.createDataFrame([*data, (1000, data[toxic - 1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == toxic)) for i, _ in data], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).select("doc.doc_id", "score", "evidence").collect()}
    assert got[1000].score >= 0.5 and got[1000].evidence[0].doc_id == toxic and abs(got[1000].evidence[0].cosine - 1) < 1e-5
    assert all(r.score < 0.5 and r.evidence for i, r in got.items() if i not in (toxic, 1000))


def test_model_learns_order_and_keeps_probabilities(docs, empty, rows):
    text = np.tile([1, 2, 3, 0], 2000)
    counts = np.bincount(text).astype(float)
    model, cuts = recurrent.new_model(counts), recurrent.token_classes(counts)
    trained = recurrent.train(model, cuts, text, 0)
    assert recurrent.score(trained, cuts, [text[:400]], 0) > recurrent.score(model, cuts, [text[:400]], 0) / 4
    sums = [np.exp(recurrent.log_probabilities(trained, cuts, np.ones((1, 24), np.float32), np.array([t])))[0] for t in range(4)]
    assert abs(sum(sums) - 1) < 1e-5
    got = {r.doc_id: r for r in likelihood.score_documents(docs).collect()}
    words = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""), None] for r in rows}
    seen = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(seen.values())
    for i, ws in words.items():
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(ws), total) and abs(got[i].base_score - base) < 1e-6
    assert likelihood.score_documents(empty).isEmpty()


def test_network_trains_on_the_last_tokens():
    """Text whose length doesn't divide evenly among the lanes; token 2 stands only at its end."""
    counts, text = np.array([640.0, 640.0, 31.0]), np.append(np.arange(1280) % 2, np.full(31, 2)).astype(np.int32)
    model = recurrent.new_model(counts)
    trained = recurrent.train(model, recurrent.token_classes(counts), text, 0)
    assert all(np.isfinite(v).all() for v in trained.values()) and (trained["input"][2] != model["input"][2]).any()


def test_model_trains_on_all_text(spark):
    docs = spark.range(1800).selectExpr("id doc_id", "repeat(concat('a b c d', id % 7, ' '), 25) text").repartition(4)
    counts = likelihood.word_counts(docs)
    total = counts.agg({"n": "sum"}).first()[0]
    model, shown = likelihood.train_model(docs, likelihood.make_lexicon(counts), total)
    assert shown == total == 1800 * 101 and all(np.isfinite(v).all() for v in model.values())


def test_model_sees_each_text_once_in_a_small_corpus(spark):
    docs = spark.range(90).selectExpr("id doc_id", "repeat(concat('a b c d', id % 7, ' '), 25) text")
    counts = likelihood.word_counts(docs)
    assert likelihood.train_model(docs, likelihood.make_lexicon(counts), 90 * 101)[1] == 90 * 101


def test_null_and_repeated_ids(spark):
    odd = spark.createDataFrame([(None, "a b c d", None, 1, 2), (1, None, None, 1, 2), (1, None, None, 1, 2), (1, "a b c d", "s", 1, 2)], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for got in (likelihood.score_documents(odd), repeats.cut_repeats(odd), orderhash.compare_with_next(odd), simhash.near_duplicate_groups(odd),
                mixing.taken_words(odd.select("doc_id", "source", mixing.word_count().alias("size"))), toxicity.score_documents(odd, labels)):
        assert got.count() == 4


def test_terms_of_words_share_beginnings_and_are_counted_once_per_text():
    keys, there = toxicity.term_keys([b"stupid!", b"stupidity", b"--", b"st\xc3\xbcck", b"a"])
    assert there.sum(axis=1).tolist() == [5, 6, 0, 4, 1]
    assert (keys[0] == keys[1]).tolist() == [False, True, True, True, True, False]
    known = np.unique(keys[:2][there[:2]])
    texts = [b"stupid stupid stupidity", b"Stupid, a", b"stuck", b""]
    terms = toxicity.Terms(known, np.arange(len(known)))
    text, term, _ = terms(texts)
    assert terms.documents(texts).tolist() == np.bincount(term[term < len(known)], minlength=len(known)).tolist()
    assert terms.documents(texts)[np.searchsorted(known, keys[0, 1])] == 3


def test_new_words_are_encoded_together_and_give_the_ids_of_whole_texts():
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole, sent = encode._ids, []
    encode._ids = lambda texts: (sent.extend(texts), whole(texts))[1]
    # Made-up texts with unusual white space, a special token's name and the letter that stands for a blank in the vocabulary.
    texts = ["one two three four", "", " ", " a  b \n c d", "a <|endoftext|> b", "a\u3000 b c", "\u00e9 \u0120x \u0120 y", " ".join(f"w{i}" for i in range(500))]
    assert encode(texts) == whole(texts) == encode(texts)
    assert len(sent) < 30


def test_texts_are_cut_at_single_blanks_only(monkeypatch):
    pattern, cut = packing._CUT, []
    monkeypatch.setattr(packing, "_CUT", type("Counted", (), {"split": lambda text: (cut.append(text), pattern.split(text))[1]}))
    for text in ["one two\nthree four", "one", "\u00e9 \u0120x y"]:
        assert packing._cut(text) == pattern.split(text)
    assert not cut  # these need no pattern
    for text in ["", " ", " a b", "a b ", "a  b c", "a\n b c", "a \tb c", "a\u3000 b c", "a \x1fb\xa0 c"]:
        assert packing._cut(text) == pattern.split(text)


def test_words_with_the_same_beginning_share_its_terms():
    terms = toxicity.Terms(np.zeros(0, np.int64), np.zeros(0, np.int32))
    terms([b"understand understanding, understandable", b"understands ubiquity"])
    assert sorted(terms._starts) == ["ubiquit", "underst"]
    assert len(terms._places) == 5


def test_each_worker_makes_a_broadcast_object_once(spark):
    made = spark.sparkContext.broadcast(MadeByWorkers(uuid.uuid4))

    def run(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"worker": pa.array([os.getpid()], pa.int32()), "name": [made.value.hex]})

    seen = {(r.worker, r.name) for r in spark.range(64).repartition(64).mapInArrow(run, "worker int, name string").collect()}
    assert len(seen) == len({worker for worker, _ in seen})


def test_index_needs_memory_for_its_entries_only():
    rng = np.random.default_rng(4)
    entries = np.argwhere(rng.random((400, 2000)) < 0.06)  # terms by vectors
    index = toxicity.Index(entries[:, 1].astype(np.uint16), np.ones(len(entries), np.float32), np.bincount(entries[:, 0], minlength=400), 2000)
    assert sum(v.nbytes for v in vars(index).values() if isinstance(v, np.ndarray)) < 10 * len(entries)
