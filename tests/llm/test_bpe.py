"""Test that BPE encoding matches tiktoken and that round trips are lossless."""

import hashlib
import struct
import sys
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_audit.llm import bpe
from ledger_audit.llm.queries import bpe_round_trip
from ledger_audit.sources.tables import create_literal_table
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows, load_reference_encoder


def encode_locally(vocabulary, text):
    words, occurrences, _ = vocabulary.split([text])
    return vocabulary.encode_words(words).take(occurrences).flatten().to_pylist()


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, encoder):
    encoded = make_documents(spark, edge_case_rows()).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    result = encoded.select(
        "doc_id", "ids", bpe.decode("ids", vocabulary).cast("string")
    )
    expected = [
        (doc_id, encoder.encode_ordinary(text or ""), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_returns_token_ids_and_decoded_bytes(
    spark, vocabulary, encoder, packed
):
    round_trip_col = bpe.round_trip("text", vocabulary, packed).alias("trip")
    result = (
        make_documents(spark, edge_case_rows())
        .select("doc_id", round_trip_col)
        .select("doc_id", "trip.*")
    )
    expected = []
    for doc_id, text in edge_case_rows():
        ids = encoder.encode_ordinary(text or "")
        ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        expected.append((doc_id, ids, (text or "").encode()))
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
def test_round_trip_digests_match_reference(spark, request, encoder, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in read_rows(data_dir, "documents"):
        text = row["text"] or ""
        ids = encoder.encode_ordinary(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_all_assigned_code_points(name):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = (
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"a{c}{c}'s {c}1" if ord(c) < 0x3400 else f"{c}'s" for c in assigned)
    expected = load_reference_encoder(name).encode_ordinary(text)
    assert encode_locally(bpe.Vocabulary.load(name), text) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=24), min_size=1, max_size=5),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, words):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, start=256)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    actual = bpe.Vocabulary(ranks).encode_words(words).to_pylist()
    assert actual == [reference.encode_ordinary(word) for word in words]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    cases = [None, [], [64], [64, None], [-1], [vocabulary.size]]
    df = create_literal_table(
        spark, enumerate(cases), "n int, ids array<int>"
    ).coalesce(1)
    decoded = df.select("n", bpe.decode("ids", vocabulary).cast("string"))
    assert_rows_equal(decoded, enumerate([None, "", "a", None, None, None]))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("texts", [[], [None]])
def test_encode_handles_empty_table_and_null_text(spark, vocabulary, texts):
    encoded = make_documents(spark, list(enumerate(texts))).select(
        bpe.encode("text", vocabulary)
    )
    assert rows(encoded) == [([],)] * len(texts)
