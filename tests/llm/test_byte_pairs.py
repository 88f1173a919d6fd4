"""Encodings against the tiktoken library, for whole texts, appended texts and edits.  All texts are invented."""

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from wordbond.llm import byte_pairs as B

ODD = "ab cdE'st 're 'll  \n\t\r 019²½é ü汉字אב🙂👩‍👩‍👧́​　՘\U0001e6c0_-...!!"
texts = st.lists(st.one_of(st.text(max_size=6), st.text(alphabet=ODD, max_size=12),
                           st.sampled_from([" the", "ation", "    ", "don't", "zzzz", "Überprüfung", "שלום"])), max_size=12).map("".join)


@pytest.fixture(scope="module")
def codec():
    return B.Codec(B.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], B.RANKS_FILE)))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_random_texts_appends_and_edits(codec, library):
    @settings(max_examples=400, deadline=None)
    @given(texts, texts, st.integers(0, 80), st.integers(0, 10))
    def check(text, new, start, size):
        assert codec.encode(text) == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
        start = min(start, len(text))
        edited = B.EncodedText(codec, text)
        edited.replace(start, min(len(text), start + size), new)
        assert edited.text == text[:start] + new + text[start + size:]
        assert edited.ids() == library.encode_ordinary(edited.text)
        edited.append(new)
        assert edited.ids() == library.encode_ordinary(edited.text)

    check()


def test_random_vocabularies():
    """Also with ranks that no training would give, and tokens that no merges reach."""
    rng = random.Random(4)
    for _ in range(60):
        ranks = {bytes([b]): b for b in range(256)}
        for size in [2, 2, 2, 3, 3, 4, 5, 6, 3, 2]:
            ranks.setdefault(bytes(rng.choice(b"abc") for _ in range(size)), len(ranks))
        order = list(ranks)[256:]
        rng.shuffle(order)
        ranks = {bytes([b]): b for b in range(256)} | {token: 256 + i for i, token in enumerate(order)}
        own = B.Codec.__new__(B.Codec)
        own.__setstate__((ranks, r".+", {}))
        library = tiktoken.Encoding("own", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
        for _ in range(40):
            text = "".join(rng.choice("abc") for _ in range(rng.randint(1, 30)))
            assert own.encode(text) == library.encode_ordinary(text)
            table = B.Prefixes(own, text.encode())
            start = rng.randint(0, len(text))
            end, new = rng.randint(start, len(text)), "".join(rng.choice("abc") for _ in range(rng.randint(0, 4)))
            table.replace(start, end, new.encode())
            assert table.last == B.Prefixes(own, table.data).last


def test_an_edit_encodes_little_again(codec):
    table = B.Prefixes(codec, b"abcdefghij" * 2000)
    assert table.replace(10_000, 10_001, b"Q") < 200
    text = B.EncodedText(codec, "some words of a text " * 500)
    assert text.replace(5000, 5001, "?") < 10


def test_tables_keep_every_row(spark, codec, library, monkeypatch):
    monkeypatch.setattr(B, "ROWS", 3)
    rows = [(1, "Hello there, hello", 0), (1, "Hello there, hello", 0), (None, "no id", 1), (2, None, 2), (3, "", 3),
            (4, "x" * 50_000, 4), (5, "word \n\n" * 20_000, 5), (None, None, None)]
    schema = "doc_id long, text string, ids int"
    docs = spark.createDataFrame(rows, schema)
    out = sorted(((r.doc_id or 0, list(r.ids), bytes(r.data)) for r in B.decode(B.encode(docs, codec), codec).collect()))
    assert out == sorted((i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert B.decode(B.encode(spark.createDataFrame([], schema), codec), codec).count() == 0


def test_document_digests(spark, library, scratch):
    rows = [(1, "A text, and more of it.", "en", "web", 23), (2, None, None, None, None), (3, "", "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = set()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected.add((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert {tuple(r) for r in B.encode_documents(spark, scratch).collect()} == expected
