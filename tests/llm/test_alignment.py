"""Token alignment against a plain calculation per text, on rows made up for the tests."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from parkflow.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in (alignment.FIRST_TOKENIZER, alignment.SECOND_TOKENIZER)]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no tokenizer files")


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        sizes = {i: len(t) for t, i in json.load(file)["model"]["vocab"].items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    all_groups = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        groups, at_a, at_b, ga, gb = [], 0, 0, [], []
        if text and b"".join(map(piece, b)) == (" " + text).encode():
            a, b = a[::-1], b[::-1]
            while a or b:
                if at_a <= at_b and a or not b:
                    ga.append(a.pop())
                    at_a += sizes[ga[-1]]
                else:
                    gb.append(b.pop())
                    at_b += len(piece(gb[-1]))
                if at_a == at_b:
                    groups.append((ga, gb))
                    ga, gb = [], []
        all_groups.append(groups)
    count = Counter(p for groups in all_groups for p in {(x, y) for ga, gb in groups for x in ga for y in gb})
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    out = []
    for groups in all_groups:
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(count[p] == most[p[0]] for p in links),
                    sum(count[p] for p in links), text and hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß漢字😀.,'-019", k=draw.randint(1, 9))) for _ in range(200)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    odd = [None, "", " ", "  ", "\n", "a", "a▁b", "<|endoftext|> <s></s><0x41>", " a  b \t c\r\n\x00", "x" * 3_000, "漢字" * 900, "don't'll 's" * 200, " é é " * 300, "a,b" * 700]
    return [*made, *odd, *made[:5], "".join(words) * 3, "  ".join(words) * 2]


@pytest.mark.parametrize(("size", "joined", "words"), [(1 << 16, 16, 300_000), (97, 2, 500), (1000, 3, 50)])
def test_alignment_equals_a_plain_calculation(spark, texts, size, joined, words):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, *FILES, size, joined, words).collect()}
    for i, expected in enumerate(plain(texts)):
        assert got[i] == expected, (i, texts[i] and texts[i][:80])
    assert len(got) == len(texts)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (1, "a")], "doc_id long, text string")
    assert alignment.align_documents(docs.limit(0), *FILES).isEmpty()
    assert sorted((r.doc_id or 0, r.n_groups, r.count_sum) for r in alignment.align_documents(docs, *FILES).collect()) == [(0, 2, 5), (0, 2, 5), (1, 0, 0), (1, 1, 3)]
