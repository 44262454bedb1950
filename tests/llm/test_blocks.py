"""Test word hashing and key counting across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledger_audit.llm.blocks import Blocks, DistinctKeys
from ledger_audit.llm.tasks import iter_slices, text_bytes
from ledger_audit.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents, generate_text


@given(st.lists(st.text("aA \t\n\x00é", max_size=40), max_size=6), st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lower_case):
    column = pa.array([b"sliced off", *(text.encode() for text in texts)])[1:]
    words = Words(column, lower_case)
    expected = [
        (text.encode().lower() if lower_case else text.encode()).split()
        for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slices_are_size_bounded_without_splitting_rows():
    column = pa.array([b"ab", b"", b"c" * 50, b"de", None, b"fgh"])
    assert list(iter_slices(column, 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_128_bit_keys_with_same_prefix_remain_distinct():
    hashes = np.array([[7, 1], [7, 2], [3, 2], [7, 1]], np.uint64)
    keys = DistinctKeys(hashes)
    assert keys.counts.tolist() == [1, 2, 1]
    assert (keys.distinct[keys.index] == hashes).all()


def test_blocks_receive_global_counts_without_hot_key_skew(spark):
    rows = [(i, generate_text(100, i) + " the" * 200) for i in range(30)]
    docs = make_documents(spark, rows).select(
        "doc_id", text_bytes("text").alias("text")
    )

    def extract_keys(block):
        return DistinctKeys(Words(block["text"]).hashes())

    def sum_word_counts(block, totals):
        sums = np.add.reduceat(
            totals[extract_keys(block).index], Words(block["text"]).bounds[:-1]
        )
        return pa.table({"doc_id": block["doc_id"], "total": sums})

    blocks = Blocks.pack(docs, block_bytes=3000)
    original_conf = dict(spark.conf.getAll)
    totals = blocks.count(extract_keys)
    assert dict(spark.conf.getAll) == original_conf

    counts = Counter(word for _, text in rows for word in text.split())
    expected = [
        (doc_id, sum(counts[word] for word in text.split())) for doc_id, text in rows
    ]
    assert_rows_equal(
        blocks.map(sum_word_counts, "doc_id long, total long", [totals]), expected
    )
    assert_rows_equal(
        totals.selectExpr("sum(seen)", "sum(weight)"), [(len(counts), counts.total())]
    )
    range_sizes = (
        totals.selectExpr("hash_range", "length(totals) AS n")
        .groupBy("hash_range")
        .sum("n")
    )
    range_sizes = [size for _, size in range_sizes.collect()]
    assert max(range_sizes) < 4 * np.mean(range_sizes)
