"""Personal data against plain regular expressions, and revealing words planted in made-up text.

All addresses, numbers and names are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from parkflow.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(x) for x in re.sub("[^0-9]", "", value)]
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    found = sorted((m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0]))
    spans = ",".join(f"{k}:{a}:{b}" for a, _, b, k in found)
    return (*(sum(x[3] == k for x in found) for k in PATTERNS), hashlib.sha256(spans.encode()).hexdigest(), spans)


ODD = [None, "", " ", "a@b.c", "x@y", "a@b@c.de_f@g.h", "é😀 1.2.3.4.5.6.7.8", "256.1.1.1 0255.001.1.1", "4111 1111 1111 1111", "4111-1111--1111-1111",
       "+1 (743) 555-3824 ", "+12345", "++4930123456789.", "9" * 30_000, "x" * 30_000, "a." * 9_000 + "@" + "b." * 9_000 + "c", "1.2.3.4 " * 500]


def test_entities_equal_plain_patterns(spark):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("ab1234567890@.+- ()é\n", weights=[3, 1, *[2] * 10, 1, 6, 1, 2, 3, 1, 1, 1, 1], k=300)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: tuple(r)[1:] for r in disclosure.private_spans(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert disclosure.private_spans(docs.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def letters(spark):
    """Letters about one person, of whom some name the address, among others; and copies of one passage with an address."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]
    prose = lambda: " ".join(draw.choices(words, k=60))
    rows = [f"{prose()} {draw.choice(words)} Quillfeather {prose()[:40]} q.f@mail.example {prose()}" for _ in range(8)]
    rows += [f"{prose()} Quillfeather, {prose()}", f"{prose()} room77 {prose()}", None, ""]
    rows += ["Passage unusualword copied with p@mail.example in it"] * 9 + [prose() for _ in range(300)]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "doc_id long, text string, terms string")


def test_words_that_tell_of_an_address_are_masked(letters):
    got = {r.doc_id: r for r in disclosure.find_private(letters).collect()}
    assert len(got) == letters.count()
    for i in range(9):
        assert [x.kind for x in got[i].spans] == (["term", "email"] if i < 8 else ["term"])
    assert all(x.kind == "email" for i in range(9, len(got)) for x in got[i].spans)


def test_sanitised_text_keeps_all_else(letters):
    before = {r.doc_id: r.text for r in letters.collect()}
    cleaned = disclosure.sanitise(letters)
    after = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == letters.columns
    assert after == {i: t and t.replace("Quillfeather", "").replace("q.f@mail.example", "[EMAIL]").replace("p@mail.example", "[EMAIL]") for i, t in before.items()}


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (None, "a@b.c"), (1, None), (1, "1.2.3.4")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip) for r in disclosure.private_spans(docs).collect()) == [(0, 1, 0), (0, 1, 0), (1, 0, 0), (1, 0, 1)]
