"""Tests for files, databases, topics and keyed tables. Phone numbers and credentials are fake."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import concat, desc, expr, lit
from offerlake.sources.csv_files import parse_csv_lines, read_csv_cells, read_csv_lines
from offerlake.sources.database import Database
from offerlake.sources.keyed_table import KeyedTable, deliveries
from offerlake.sources.lake import copy_tables, read_table
from offerlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from offerlake.workspace import (
    materialize_as_table,
    resolve_output_folder,
    self_cleaning,
)
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    records,
    settings,
    to_sorted_tuples,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def scores(spark, tmp_path):
    columns = {"key": "string", "score": "int"}
    return KeyedTable(spark, str(tmp_path / "scores"), columns, "version", ["key"])


def upsert(table, version, *rows):
    batch_df = create_df(table.spark, list(rows), "key string, score int")
    table.upsert(batch_df, version, prefer=[desc("score")])


def test_temporary_output_uses_unique_folder_under_checkpoint_dir(spark):
    folder = resolve_output_folder(spark)
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder != resolve_output_folder(spark)


def test_self_cleaning_removes_only_its_own_intermediate_tables(spark):
    @self_cleaning
    def double_rows(df, iterations):
        df = materialize_as_table(df.union(df))
        return double_rows(df, iterations - 1) if iterations > 1 else df

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize_as_table(spark.range(3))
    existing_paths = set(checkpoint_dir.glob("offerlake-*"))
    assert (double_rows(input_df, 3).count(), input_df.count()) == (24, 3)
    assert len(set(checkpoint_dir.glob("offerlake-*")) ^ existing_paths) == 1


def test_copy_tables_retries_failed_copy_and_skips_completed_copy(
    spark, awkward, sample, tmp_path
):
    (tmp_path / "crm_data.parquet" / "_temporary").mkdir(parents=True)
    for source in (awkward, sample):
        copy_tables(spark, source, str(tmp_path), "crm_data")
    assert_matches_sql(
        read_table(spark, str(tmp_path), "crm_data"), "FROM crm_data", awkward
    )


def test_keyed_table_snapshot_incremental_and_time_travel_reads(scores, tmp_path):
    assert scores.list_versions() == [] == to_sorted_tuples(scores.read_snapshot())
    upsert(scores, 1, ("a", 9), ("c", 3), (None, 1))
    upsert(scores, 2)
    upsert(scores, 10, ("a", 2), ("b", 1), ("b", 5), (None, 0))
    latest_rows = [(None, 0, 10), ("a", 2, 10), ("b", 5, 10)]
    assert scores.list_versions() == [1, 10]
    assert to_sorted_tuples(scores.read_snapshot()) == [*latest_rows, ("c", 3, 1)]
    assert to_sorted_tuples(scores.read_incremental(1)) == latest_rows
    assert to_sorted_tuples(scores.read_as_of(9)) == [
        (None, 1, 1),
        ("a", 9, 1),
        ("c", 3, 1),
    ]
    compacted = scores.compact_into(str(tmp_path / "compacted"))
    assert to_sorted_tuples(compacted.history()) == to_sorted_tuples(
        scores.read_snapshot()
    )


def test_overwrite_drops_stale_keys_and_preserves_earlier_versions(spark, scores):
    upsert(scores, 1, ("a", 1), ("b", 1))
    scores.overwrite(create_df(spark, [("b", 2)], "key string, score int"), 2)
    upsert(scores, 3, ("c", 3))
    assert to_sorted_tuples(scores.read_snapshot()) == [("b", 2, 2), ("c", 3, 3)]
    scores.overwrite(create_df(spark, [], "key string, score int"), 4)
    assert scores.read_snapshot().isEmpty() and scores.read_incremental(0).isEmpty()
    assert to_sorted_tuples(scores.read_as_of(1), "key") == [("a",), ("b",)]
    snapshots_df = scores.read_as_of_each(scores.list_versions(), "as_of")
    assert to_sorted_tuples(snapshots_df, "as_of", "key") == [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
    ]


def test_rewriting_version_with_empty_batch_clears_it(scores):
    upsert(scores, 1, ("a", 1))
    upsert(scores, 1)
    assert scores.read_snapshot().isEmpty()


def test_upsert_is_atomic_and_idempotent(spark, scores):
    upsert(scores, 1, ("a", 1))
    failing_df = spark.range(3).selectExpr(
        "string(id) AS key", "int(if(id = 2, raise_error('disk full'), id)) AS score"
    )
    for version in (1, 2):
        with pytest.raises(PySparkException, match="disk full"):
            scores.upsert(failing_df, version)
    assert to_sorted_tuples(scores.history()) == [("a", 1, 1)]
    upsert(scores, 2, ("a", 2))
    upsert(scores, 2, ("a", 2))
    assert to_sorted_tuples(scores.history()) == [("a", 1, 1), ("a", 2, 2)]


def test_incremental_read_prunes_earlier_version_partitions(scores, tmp_path):
    upsert(scores, 1, ("a", 1))
    upsert(scores, 2, ("b", 2))
    (tmp_path / "scores" / "version=1" / "broken.parquet").write_text("not Parquet")
    assert to_sorted_tuples(scores.read_incremental(1)) == [("b", 2, 2)]


def test_delivery_batches_are_ordered_and_use_separate_files(spark):
    df = create_df(
        spark, [(10, "c"), (2, "a"), (10, "d"), (9, None)], "batch_no int, name string"
    )
    batches = dict(deliveries(df, "batch_no"))
    assert [
        (batch_no, to_sorted_tuples(batch_df, *df.columns))
        for batch_no, batch_df in batches.items()
    ] == [
        (2, [(2, "a")]),
        (9, [(9, None)]),
        (10, [(10, "c"), (10, "d")]),
    ]
    files = [file for batch_df in batches.values() for file in batch_df.inputFiles()]
    assert len(files) == len(set(files)) >= len(batches)


def test_csv_row_order_is_preserved_across_input_splits(spark, tmp_path):
    msisdns = [f"{n:05}" for n in range(900)]
    for name, chunk in {"a.csv": msisdns[:200], "b.csv": msisdns[200:]}.items():
        (tmp_path / name).write_text(
            "\n".join(["other,msisdn", *(f"x,{n}" for n in chunk)])
        )
    with settings(spark, SMALL_SPLITS_CONF):
        cells_df = read_csv_cells(spark, str(tmp_path), ["msisdn"])
        assert cells_df.rdd.getNumPartitions() > 5
        assert [row.msisdn for row in cells_df.orderBy("row_seq").collect()] == msisdns
        parsed_df, _ = parse_csv_lines(read_csv_lines(spark, str(tmp_path)))
        assert [
            values[0]
            for _, values in to_sorted_tuples(parsed_df, "line_id", "field_values")
        ] == msisdns


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_multiline_fields_are_preserved_across_input_splits(
    spark, any_scale, tmp_path, quoting
):
    rng = random.Random(quoting)
    values = [
        "".join(rng.choices('ab,,""\n\n\r é', k=rng.randrange(6))) for _ in range(1800)
    ]
    rows = [values[start : start + 3] for start in range(0, len(values), 3)]
    with (tmp_path / "crm.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting).writerows([("a", "b", "c"), *rows])
    with settings(spark, SMALL_SPLITS_CONF):
        assert read_csv_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 5
        actual = to_sorted_tuples(read_csv_cells(spark, str(tmp_path), "abc"))
    assert [record[1:] for record in actual] == [
        (*(value or None for value in row), None) for row in rows
    ]


def test_unclosed_quote_rejects_only_the_malformed_line(spark, tmp_path):
    lines = 'n,text 1,"stray 2,b 3,"two lines" 4,"stray 5,"x" 6,5" 7,"stray'.split()
    (tmp_path / "crm.csv").write_text("\n".join([*lines, "8,c"]))
    assert [
        row[1:]
        for row in to_sorted_tuples(read_csv_cells(spark, str(tmp_path), ["n", "text"]))
    ] == [
        (None, None, '1,"stray'),
        ("2", "b", None),
        ("3", "two\nlines", None),
        (None, None, '4,"stray'),
        ("5", "x", None),
        ("6", '5"', None),
        (None, None, '7,"stray'),
        ("8", "c", None),
    ]


def test_dimension_files_with_mismatched_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("domain,category\na.example,Music\n")
    (tmp_path / "b.csv").write_text("category,domain\nMusic,b.example\n")
    with pytest.raises(ValueError, match="need one header"):
        read_csv_cells(spark, str(tmp_path), ["domain", "category"]).collect()


def test_malformed_header_rejects_entire_file(spark):
    lines = [
        (1, "a", '"x,y'),
        (2, "a", "1,2"),
        (3, "b", "x"),
        (4, "b", '"1'),
        (5, "b", "2"),
    ]
    lines = create_df(
        spark, lines, "line_id bigint, file_name string, line_text string"
    )
    parsed_df, rejected_df = parse_csv_lines(lines)
    assert to_sorted_tuples(parsed_df) == [(5, "b", ["x"], ["2"])]
    assert to_sorted_tuples(rejected_df, "line_id", "reason") == [
        (1, "unclosed_quote"),
        (2, "unreadable_header"),
        (4, "unclosed_quote"),
    ]


def test_key_ranges_are_balanced_despite_gaps(spark, database):
    ids = [-(2**40), *range(400), 2**62]
    database.append(create_df(spark, [(id,) for id in ids], "id bigint"), "numbers")
    ranges = database.key_ranges(spark, "numbers", "id", readers=4)
    assert max(key_range.rows for key_range in ranges) <= 1.5 * len(ids) / 4
    assert to_sorted_tuples(database.scan(spark, "numbers", "id", ranges)) == [
        (id,) for id in ids
    ]


def test_append_once_avoids_duplicates_after_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    retries = [True]

    def write_and_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if table.endswith("_staging") and retries and retries.pop():
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_retry)
    database.append_once(spark.range(3), "numbers")
    assert (
        to_sorted_tuples(spark.read.jdbc(database.url, "numbers")) == [(0,), (1,), (2,)]
        and not retries
    )


def test_credentials_load_from_environment_and_repr_hides_password(monkeypatch):
    monkeypatch.setenv("OFFERLAKE_DB_USER", "reader")
    monkeypatch.setenv("OFFERLAKE_DB_PASSWORD", "made-up")
    database = Database.from_environment("jdbc:mysql://db.example/ads")
    assert database.properties == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(database)
    assert database.quote("id") == "`id`"


def test_folder_topic_assigns_increasing_message_ids(spark, tmp_path):
    topic = open_topic(str(tmp_path / "topic"))
    assert isinstance(topic, FolderTopic)
    for payload in ("early", "late"):
        messages_df = spark.range(2).select(lit(payload).alias("payload"))
        topic.publish(messages_df.withColumn("headers", expr("map('a', 'b')")))
    ids, payloads = zip(*to_sorted_tuples(topic.read(spark), "message_id", "payload"))
    assert len(set(ids)) == 4 and payloads == ("early", "early", "late", "late")


def test_messages_round_trip_through_kafka_records(spark):
    assert open_topic("kafka://a:9092,b:9092/events") == KafkaTopic(
        "a:9092,b:9092", "events"
    )
    produced_df = to_kafka_records(
        spark.sql("SELECT 'Tỉnh' AS payload, map('line_id', '7') AS headers")
    )
    headers_type = "array<struct<key:string,value:binary>>"
    assert produced_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    consumed_df = produced_df.withColumns(
        {
            "partition": lit(2),
            "offset": lit(5),
            "timestamp": lit(at()),
            "headers": concat("headers", "headers"),
        }
    )
    assert records(from_kafka_records(consumed_df)) == [
        {
            "message_id": 2 * 2**48 + 5,
            "received_at": at(),
            "payload": "Tỉnh",
            "headers": [("line_id", "7")],
        }
    ]
