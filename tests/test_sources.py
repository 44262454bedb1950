"""Tests for CSV files, published datasets and keyed tables."""

import csv
from decimal import Decimal
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledger_audit import read_ledger_csv, write_ledger_csv
from ledger_audit.sources import csv as ledger_csv
from ledger_audit.sources import keyed_table
from ledger_audit.sources.catalog import create_ledger_table, read_ledger_table
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.publication import publish, read_published
from ledger_audit.sources.tables import create_literal_table
from tests.builders import make_record, table
from tests.compare import assert_rows_equal, rows
from tests.odd_tables import HEADER

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)
EDGE_CASE_STRINGS = [
    " a ",
    " ",
    "a,b",
    '"',
    '""',
    'a\\"b',
    "\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "É",
]
KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_preserves_edge_case_strings_for_spark_and_stdlib_readers(spark, tmp_path):
    ledger = table(
        spark, "ledger", [make_record(text, region=text) for text in EDGE_CASE_STRINGS]
    )
    write_ledger_csv(table(spark, "ledger", [make_record("OLD")]), str(tmp_path))
    write_ledger_csv(ledger.coalesce(1), str(tmp_path))
    assert_rows_equal(
        read_ledger_csv(spark, str(tmp_path), labelled=False), rows(ledger)
    )

    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [row["Region"] for row in csv.DictReader(file)] == EDGE_CASE_STRINGS


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product(' ",\\\r\n\0a', repeat=size)
    ]
    ledger = table(spark, "ledger", [make_record(text, channel=text) for text in texts])
    labelled_df = ledger.withColumn("anomaly_type", ledger.channel)
    write_ledger_csv(labelled_df, str(tmp_path))
    assert_rows_equal(read_ledger_csv(spark, str(tmp_path)), rows(labelled_df))


def test_reads_spreadsheet_csv_export(spark, tmp_path):
    path = tmp_path / "export.csv"
    text = f"\ufeff{HEADER}\r\nT1,2023-01,NA,A,,10.0,1e1,100.005,60,40,\r\n"
    path.write_bytes(text.encode())
    expected = (
        "T1",
        "2023-01",
        None,
        "A",
        None,
        10,
        10,
        Decimal("100.01"),
        60,
        40,
        None,
    )
    assert rows(read_ledger_csv(spark, str(path))) == [expected]
    assert read_ledger_csv(spark, str(path), null_tokens=[""]).first().region == "NA"


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    ledger = table(spark, "ledger", [make_record(f'T"{n}, ') for n in range(500)])
    write_ledger_csv(ledger.coalesce(1), str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    result = read_ledger_csv(session, str(tmp_path), labelled=False, multiline=False)
    assert result.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows_equal(result, rows(ledger))


# These files are synthetic and deliberately corrupted.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            HEADER.replace("Cost,Profit", "Profit,Cost") + "\nT1,,,,,1,1,1,1,1,",
            "header",
        ),
        (f"{HEADER}\nT1,,,,,1,1,ten,1,1,", "Unreadable revenue: ten"),
        (f"{HEADER}\nT1,,,,,1.5,1,1,1,1,", "Unreadable units_sold: 1.5"),
        (f"{HEADER}\nT1,2023-01", "MALFORMED"),
    ],
)
def test_strict_csv_reader_raises_on_invalid_input(spark, tmp_path, text, complaint):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match=complaint):
        read_ledger_csv(spark, str(tmp_path)).collect()


def test_catalog_table_is_recreated_in_the_warehouse(spark):
    for key in ("OLD", "NEW"):
        create_ledger_table(
            table(spark, "ledger", [make_record(key)]), "books", "sales"
        )
    assert rows(read_ledger_table(spark, "books", "sales").select("record_id")) == [
        ("NEW",)
    ]
    assert rows(spark.sql("SELECT sum(revenue) FROM books.sales")) == [(100,)]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_published_datasets_round_trip(spark, tmp_path, file_format):
    ledger = table(
        spark, "ledger", [make_record(text, cost=None) for text in EDGE_CASE_STRINGS]
    )
    publish({"all": ledger, "none": ledger.limit(0)}, str(tmp_path), file_format)
    published = read_published(spark, str(tmp_path))
    assert_rows_equal(published["all"], rows(ledger))
    assert rows(published["none"]) == []


def test_failed_publication_is_unreadable_until_retried(spark, tmp_path):
    output_dir = str(tmp_path)
    valid_df = spark.range(2)
    publish({"first": valid_df, "second": valid_df}, output_dir)
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        publish(
            {
                "first": valid_df,
                "second": valid_df.filter("raise_error('stop') IS NULL"),
            },
            output_dir,
        )
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)
    publish({"first": valid_df, "second": spark.range(1)}, output_dir)
    assert rows(read_published(spark, output_dir)["second"]) == [(0,)]


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert rows(target.read()) == []
    target.replace(
        create_literal_table(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    target.merge(
        create_literal_table(spark, [("a", 2), ("b", 0), (None, 2)], KEY_VALUE_SCHEMA),
        "value = 0",
    )
    target.merge(
        create_literal_table(spark, [("a", 3), ("c", None)], KEY_VALUE_SCHEMA),
        "value = 0",
    )
    target.merge(create_literal_table(spark, [("a", 99)], KEY_VALUE_SCHEMA), version=3)
    with pytest.raises(ValueError, match="is at version 3"):
        target.merge(
            create_literal_table(spark, [("a", 99)], KEY_VALUE_SCHEMA), version=1
        )

    assert_rows_equal(target.read(), [("a", 3), ("c", None), (None, 2)])
    assert_rows_equal(target.read(version=2), [("a", 2), (None, 2)])


def test_keyed_table_ignores_uncommitted_merge(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    target.replace(create_literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    target.merge(create_literal_table(spark, [("a", 2), ("b", 2)], KEY_VALUE_SCHEMA))
    (tmp_path / "changes/version=2/_SUCCESS").unlink()
    assert rows(target.read()) == [("a", 1)]

    target.merge(create_literal_table(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    assert_rows_equal(target.read(), [("a", 1), ("c", 3)])


def test_keyed_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_MERGES", 3)
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for value, key in enumerate("aba"):
        target.merge(
            spark.range(1).select(F.lit(key).alias("key"), F.lit(value).alias("value"))
        )
    assert_rows_equal(target.read(), [("a", 2), ("b", 1)])
    assert all("snapshot/version=3" in path for path in target.read().inputFiles())


def test_keyed_table_reads_few_directories_after_many_small_merges(
    spark, tmp_path, monkeypatch
):
    # Simulate a snapshot too large for these small merges to trigger a rewrite.
    monkeypatch.setattr(keyed_table, "COMPACT_AT_SHARE", 1e6)
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected_states = {1: {f"k{n}": 1 for n in range(40)}}
    target.replace(
        create_literal_table(spark, expected_states[1].items(), KEY_VALUE_SCHEMA)
    )
    for version in range(2, 102):
        key, value = f"k{version * 7 % 31}", version if version % 5 else 0
        target.merge(
            spark.sql(f"SELECT '{key}' AS key, {value} AS value"), "value = 0", version
        )
        expected_states[version] = {
            k: v for k, v in {**expected_states[version - 1], key: value}.items() if v
        }
    target.merge(
        create_literal_table(spark, [("replayed", 1)], KEY_VALUE_SCHEMA), version=101
    )

    assert len({path.rpartition("/")[0] for path in target.read().inputFiles()}) == 11
    for version in (7, 63, 64, 101):
        assert_rows_equal(target.read(version), expected_states[version].items())


@pytest.mark.parametrize("note", ["", "1"])
def test_keyed_table_finds_latest_merge_with_empty_or_stale_version_pointer(
    spark, tmp_path, note
):
    target = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for value in (1, 2):
        target.merge(create_literal_table(spark, [("a", value)], KEY_VALUE_SCHEMA))
    (tmp_path / "._latest.crc").unlink()
    (tmp_path / "_latest").write_text(note)
    assert rows(target.read()) == [("a", 2)]


def test_warns_about_large_unsplittable_csv(spark, tmp_path, monkeypatch, caplog):
    write_ledger_csv(
        table(spark, "ledger", [make_record("A")] * 50).coalesce(1), str(tmp_path)
    )
    read_ledger_csv(spark, str(tmp_path), labelled=False)
    monkeypatch.setattr(ledger_csv, "LARGE_FILE_BYTES", 1000)
    read_ledger_csv(spark, str(tmp_path), labelled=False, multiline=False)
    assert not caplog.text
    read_ledger_csv(spark, str(tmp_path), labelled=False)
    assert "One task will parse" in caplog.text
