"""Tests for token counts and byte-level BPE against SentencePiece and tiktoken."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_physical_plan
from tilewise.llm import byte_bpe, queries, token_counts
from tilewise.llm.tables import get_tokenizer_path
from tilewise.runtime import create_small_dataframe


def random_texts(
    alphabet: list[str] | str, count: int, max_length: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


TEXT_FRAGMENTS = [
    *"aeiostn  \n\r\t.;)}'1é語▁🙂",
    "'s",
    "the",
    "ing",
    "  ",
    "́",
    "\U0002a6d6",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_texts(TEXT_FRAGMENTS, 1500, 40),
    *(f"a{chr(code)} {chr(code)}1" for code in range(0x3100)),
]


def make_tiktoken_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )


def test_edge_case_token_counts_match_sentencepiece(spark, pieces, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    docs_df = with_conflicting_columns(make_docs_df(spark, TEXTS), "n_tokens")
    counts_df = token_counts.with_token_counts(
        docs_df, get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (index, len((text or "").encode()), len(pieces.encode(text or "")))
        for index, text in enumerate(TEXTS)
    ]
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected
    )
    assert_conflicting_columns_preserved(counts_df)


def test_corpus_token_counts_match_sentencepiece(spark, pieces, medium_tables):
    docs = read_table_rows(medium_tables, "documents")
    sizes = [
        (doc_id, len(text.encode()), len(pieces.encode(text)))
        for doc_id, text, *_ in docs
    ]
    assert collect_multiset(queries.token_counts(spark, medium_tables)) == Counter(
        (*row, row[2] > 4096) for row in sizes
    )


def test_edge_case_texts_round_trip(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REPLAY_BYTES", 5000)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, TEXTS), "token_ids", "decoded"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks)
    encoder = make_tiktoken_encoder(ranks)
    assert {
        row.doc_id: (row.token_ids, bytes(row.decoded)) for row in result_df.collect()
    } == {
        index: (encoder.encode_ordinary(text or ""), (text or "").encode())
        for index, text in enumerate(TEXTS)
    }
    assert_conflicting_columns_preserved(result_df)


def test_pretokenization_matches_tiktoken_for_every_character(spark, ranks):
    # An apostrophe starts a new word after a letter or a number, but is grouped with any other preceding character.
    words = [
        f"{chr(code)}'s" for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(words[start : start + 512]) for start in range(0, len(words), 512)]
    encoded = (
        byte_bpe.encode(make_docs_df(spark, texts), ranks)
        .toArrow()
        .sort_by("doc_id")["token_ids"]
        .to_pylist()
    )
    encoder = make_tiktoken_encoder(ranks)
    assert [
        text[0]
        for text, token_ids in zip(texts, encoded, strict=True)
        if token_ids != encoder.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(4))
def test_out_of_order_merge_ranks_match_tiktoken(spark, seed):
    tokens = sorted(
        {text.encode() for text in random_texts("ab", 60, 5, seed) if len(text) > 1}
        | {b"ab", b"aa"}
    )
    random.Random(seed).shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = random_texts("aaaabbbb ", 400, 60, seed)
    encoded = collect_by_doc_id(
        byte_bpe.encode(make_docs_df(spark, texts), ranks), "token_ids"
    )
    assert encoded == dict(
        enumerate(make_tiktoken_encoder(ranks).encode_ordinary_batch(texts))
    )


def test_corpus_round_trip_encodes_once(spark, ranks, medium_tables):
    encoder = make_tiktoken_encoder(ranks)
    expected = Counter()
    for doc_id, text, *_ in read_table_rows(medium_tables, "documents"):
        token_ids = encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected[doc_id, len(token_ids), *digests] += 1
    result_df = queries.byte_bpe_round_trip(spark, medium_tables)
    assert get_physical_plan(result_df).count("over_slices(") == 1
    assert collect_multiset(result_df) == expected


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [0, None],
        [-1],
        [len(ranks)],
    ]
    decoded_df = byte_bpe.decode(
        create_small_dataframe(
            spark,
            list(enumerate(token_id_lists)),
            "doc_id bigint, token_ids array<int>",
        ),
        ranks,
    )
    assert collect_by_doc_id(decoded_df, "decoded") == dict(
        enumerate([b"a\xff", b"", None, None, None, None])
    )


@pytest.mark.parametrize("texts", [[], [None], ["", None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, ranks, texts):
    docs_df = make_docs_df(spark, texts, [None] * len(texts))
    result_df = token_counts.with_token_counts(
        byte_bpe.encode(docs_df, ranks), get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert result_df.select("doc_id", "token_ids", "n_tokens").collect() == [
        (None, [], 0)
    ] * len(texts)


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_by_doc_id(
        byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks), "decoded"
    ) == {1: "a�b".encode()}


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(make_docs_df(spark, []), {b"a": 0})
