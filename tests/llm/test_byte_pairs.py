"""Byte-level pair encoding against the tiktoken library, and exact decoding."""

from __future__ import annotations

import random

import pytest
import tiktoken

from lakeprep.llm import byte_pairs

# The split pattern published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.ranks_text())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(n: int) -> list[str]:
    """Made-up strings of what pieces can meet: contractions, white space of all sorts, digits, marks, rare letters."""
    rng = random.Random(4)
    parts = [*"  \n\t'''srtvmdlelabçÉ漢1²½!.,|\x85\xa0\x1c\0", "'re", "'ll", "'ve", "'S", "word", "  \n", " '", "😀", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


def test_ids_equal_those_of_the_library(ranks, library):
    encoder = byte_pairs.PairEncoder(ranks, byte_pairs.code_point_kinds())
    texts = odd_texts(20_000)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_long_pieces_and_long_texts_equal_the_library(ranks, library, monkeypatch):
    rng = random.Random(7)
    texts = ["ab" * 3000, "".join(rng.choices("etaoinshr", k=5000)), "!" * 777 + " x", " " * 3000 + "y", " ".join(odd_texts(3000))]
    monkeypatch.setattr(byte_pairs, "GROUP_CHARS", 500)
    encoder = byte_pairs.PairEncoder(ranks, byte_pairs.code_point_kinds())
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_decoding_gives_back_whole_texts_and_any_part(spark, library):
    texts = [*odd_texts(200), None, "", "plain words " * 5000]
    docs = spark.createDataFrame([(k if k else None, t, "kept out") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    docs = docs.union(docs.where("doc_id = 3"))
    encoded = byte_pairs.encode(docs).cache()
    for start, stop in ((0, None), (5, 11), (7, 7), (4, None)):
        found = byte_pairs.decode(encoded, start=start, stop=stop).collect()
        assert len(found) == len(texts) + 1
        for row in found:
            text = texts[row.doc_id or 0]
            assert bytes(row.bytes) == (text or "").encode()[start:stop]
            assert row.ids == library.encode_ordinary(text or "")
            assert (row.ends or [0])[-1] == len((text or "").encode())


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs)).count() == 0
