"""Test pre-tokenization against the regex, token ids against tiktoken, and round-trip decoding."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from tests.compare import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    load_rows,
    create_edge_case_documents,
    documents_from_texts,
)
from tillroll.llm import bpe
from tillroll.llm.corpus import RANK_FILE, load_default_vocabulary
from tillroll.llm.pretokenize import PreTokenizer
from tillroll.llm.queries import token_digests
from tillroll.llm.scans import exclusive_scan
from tillroll.sources.tables import create_summary_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    alphabet = "''''   stmdrvellSx\n\t\xa0\x1c\0.7²é李🍕"
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 1001])
def test_exclusive_scan_matches_sequential_prefix_sum(length):
    steps = np.arange(length)
    states = exclusive_scan(steps, np.int64(5), np.add, np.add)
    assert list(states) == list(5 + steps.cumsum() - steps)


def test_pretokenizer_matches_split_regex(vocabulary):
    texts = random_texts(30_000)
    pieces, offsets = PreTokenizer(vocabulary.kinds)(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert pieces[start:end] == regex.findall(PATTERN, text)


def test_ids_match_tiktoken_for_all_scripts_and_long_pieces_with_small_cache(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 50)
    rng = random.Random(1)
    codec = bpe.Codec(vocabulary)
    characters = [
        chr(code_point)
        for code_point in range(0x32500)
        if not 0xD800 <= code_point < 0xE000
    ]
    batches = [
        random_texts(2000),
        ["".join(f"{character}'s 1{character}" for character in characters)],
        [unit * count for unit in ("ab", *"a 0=李") for count in (2, 3, 64, 65, 5000)],
        ["".join(rng.choices("etaoinsé", k=size)) for size in range(1, 300)],
        ["", ""],
    ]
    for batch in batches * 2:
        expected = list(map(library.encode_ordinary, batch))
        assert codec.encode(pa.array(batch)).to_pylist() == expected


def test_token_digests_match_tiktoken(spark, library, medium_data):
    expected = []
    for row in load_rows(medium_data, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        hash_inputs = (",".join(map(str, token_ids)), row["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(token_ids), *digests))
    result_df = token_digests(spark, medium_data)
    assert sorted(result_df.collect()) == sorted(expected)


def test_encode_and_decode_does_not_shuffle(spark, vocabulary):
    assert "Exchange" not in get_query_plan(
        bpe.encode_and_decode(documents_from_texts(spark, ["one"]), vocabulary)
    )


def test_edge_case_rows_round_trip_through_token_ids_and_offsets(
    spark, vocabulary, library
):
    docs = create_edge_case_documents(spark).withColumn("token_ids", lit("old"))
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_keeps_extra_columns(decoded_df)
    rows = decoded_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.decoded == (row.text or "").encode()
        end_offsets = [*row.token_offsets[1:], len(row.decoded)]
        tokens = [
            row.decoded[start:end] for start, end in zip(row.token_offsets, end_offsets)
        ]
        assert tokens == library.decode_tokens_bytes(row.token_ids)
    assert (
        bpe.encode_and_decode(documents_from_texts(spark, []), vocabulary).collect()
        == []
    )


def test_handles_unknown_token_ids_and_invalid_utf8(spark, vocabulary):
    token_rows = [(None,), ([],), ([64, -1],), ([64],), ([10**6],), ([None],)]
    decoded_df = bpe.decode(
        create_summary_df(spark, token_rows, "token_ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        None,
        b"a",
        None,
        None,
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = bpe.encode_and_decode(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    )
    assert invalid_utf8_df.select("decoded").first() == ("a�".encode(),)
