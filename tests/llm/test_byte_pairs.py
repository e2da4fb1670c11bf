"""Prefix encoding against an independent tokenizer library, and exact round trips."""

from __future__ import annotations

import random
import struct

import pytest
import tiktoken

from retailscope.llm.byte_pairs import PIECES, BytePairs, byte_pairs, decode_documents, encode_documents, read_ranks

TEXTS = [None, "", " ", "\n\n  \t x", "It's 12345 über-naïve — 東京 🙂🙂", "a" * 3000, " " * 500 + "end", "<|endoftext|>", "\x00 é́"]


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs(read_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def test_documents_match_library_and_round_trip(spark, library):
    rnd = random.Random(3)
    texts = TEXTS + ["".join(rnd.choices("theandr éßñ'.,\n 12東", k=rnd.randint(1, 400))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, read_ranks()), read_ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row.decoded) == text.encode()
    assert encode_documents(docs.limit(0), read_ranks()).collect() == []


def test_appends_and_edits_equal_a_new_encoding():
    pairs, rnd = byte_pairs(read_ranks()), random.Random(5)
    for _ in range(60):
        data = "".join(rnd.choices("theingaos", k=rnd.randint(1, 600))).encode()
        last = pairs.last_tokens(data)
        assert pairs.last_tokens(data, last[: len(data) // 2]) == last
        start = rnd.randint(0, len(data))
        end = rnd.randint(start, min(len(data), start + 5))
        edited, found = pairs.replaced(data, last, start, end, rnd.choice([b"", b"the", b"x"]))
        assert found == pairs.last_tokens(edited)


def test_new_words_take_no_merges_of_their_own():
    class Counted(BytePairs):
        merges = 0

        def merged(self, *args, **options):
            self.merges += 1
            return super().merged(*args, **options)

    counted, rnd = Counted(byte_pairs(read_ranks()).ranks), random.Random(7)
    words = {"".join(rnd.choices("theingaosr", k=12)) for _ in range(2000)}
    used = {token for word in words for token in counted.last_tokens(word.encode())}
    first = counted.merges
    assert first < 2 * len(used)
    for word in words:
        counted.last_tokens(word[::-1].encode())
    assert counted.merges - first < len(words) / 10


def test_pairs_stay_apart_as_merging_leaves_them():
    pairs, rnd = byte_pairs(read_ranks()), random.Random(9)
    tokens = sorted(pairs.ranks, key=len)[:2000]
    for left, right in (rnd.choices(tokens, k=2) for _ in range(5000)):
        assert pairs.follows[left, right] == (pairs.merged(left + right) == [left, right])


def test_pieces_are_encoded_without_working_out_every_prefix():
    pairs, rnd = BytePairs(byte_pairs(read_ranks()).ranks), random.Random(11)
    follows = pairs.follows

    class Counted(dict):
        asked = 0

        def __getitem__(self, pair):
            self.asked += 1
            return follows[pair]

    words = ["".join(rnd.choices(["the", "ing", "tion", "able", "er", "ou"], k=6)).encode() for _ in range(500)]
    pairs.follows = every = Counted()
    last = [pairs.last_tokens(word)[-1] for word in words]
    pairs.follows = needed = Counted()
    ids = [pairs.encode_piece(word) for word in words]
    assert [pairs.tokens[i[-1]] for i in ids] == last
    assert needed.asked < 0.7 * every.asked
