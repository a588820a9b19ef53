"""Tests for file I/O, keyed tables and shared storage."""

import csv
import json
import logging
import random
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from launchcast.reporting import MAX_LOGGED_ROWS, log_table
from launchcast.sources import files, keyed_table, storage
from launchcast.sources.keyed_table import KeyedTable
from launchcast.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    collect_by_key,
    timestamp_at_minute,
    settings,
)


def test_csv_round_trips_arbitrary_text_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a,\"'\\\n\r\t #é\U0001f3ae", k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    texts += ["NA", "NaN", "null", '""', "\r\n", "x" * 2_000_000, "text"]
    rows = [
        (text, n, timestamp_at_minute(0) + timedelta(microseconds=n), text)
        for n, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, "text string, n int, at timestamp, last string")
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(files.read_csv(spark, str(tmp_path / "csv"), df.schema), df)

    csv.field_size_limit(2**22)
    cells = {}
    for part in (tmp_path / "csv").glob("part-*"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            cells |= {
                int(row["n"]): (row["text"], row["last"])
                for row in csv.DictReader(csv_file)
            }
    assert cells == {n: (text, text) for n, text in enumerate(texts)}


def test_csv_stores_lists_and_maps_as_json(spark, tmp_path):
    rows = [
        (1, ['é"\n', None, "", "", "\U0001f3ae"], {"日本": 2}, ""),
        (2, None, None, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "appid int, items array<string>, votes map<string,bigint>, name string",
    )
    files.write_csv(df.repartition(1), str(tmp_path / "csv"))

    [part] = (tmp_path / "csv").glob("part-*")
    assert all(
        text in part.read_text("utf-8") for text in ("日本", "\U0001f3ae", "\n2,,,\n")
    )
    actual = sorted(files.read_csv(spark, str(tmp_path / "csv"), df.schema).collect())
    assert actual == [(*rows[0][:3], None), (2, [], {}, None)]


def test_csv_reads_malformed_json_cell_as_empty(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("appid,items\n1,[oops\n")
    schema = StructType.fromDDL("appid int, items array<string>")
    assert files.read_csv(spark, str(tmp_path / "cells.csv"), schema).collect() == [
        (1, [])
    ]


def test_json_lines_keep_null_fields_and_records_with_type_mismatches(spark, tmp_path):
    df = create_local_df(spark, [(1, None)], "appid bigint, tags array<string>")
    files.write_json_lines(df, str(tmp_path / "lines"))
    written_lines = [
        line
        for part in (tmp_path / "lines").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert [json.loads(line) for line in written_lines] == [{"appid": 1, "tags": None}]

    # Include deliberately malformed lines.
    (tmp_path / "lines" / "more").write_text(
        '\n{oops\n[]\n{"appid": 2, "tags": {}}\n{"appid": 3, "tags": ["a"]}\r\n'
    )
    actual_df = files.read_json_lines(spark, str(tmp_path / "lines"), df.schema)
    assert sorted(actual_df.collect()) == [(1, None), (2, None), (3, ["a"])]


def test_writers_only_overwrite_previous_output(spark, tmp_path):
    for size in (3, 2):
        assert (
            files.write_parquet(spark.range(size), str(tmp_path / "table")).count()
            == size
        )
    (tmp_path / "table" / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "table", tmp_path / "table" / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_csv(spark.range(1), str(path))
    assert (tmp_path / "table" / "notes.txt").read_text() == "mine"


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark,
            str(tmp_path),
            ("appid",),
            StructType.fromDDL("appid bigint, name string"),
        )

    @staticmethod
    def merge(table, version, *rows):
        table.merge(
            version,
            create_local_df(table.spark, rows, table.schema),
            delete_if=col("name") == "gone",
        )

    @staticmethod
    def names(df):
        return {appid: row["name"] for appid, row in collect_by_key(df).items()}

    def test_upserts_deletes_and_time_travel(self, table):
        assert (table.latest_version(), table.read().count()) == (None, 0)
        table.create(create_local_df(table.spark, [(1, "a"), (2, "b")], table.schema))
        self.merge(table, 1, (2, None), (3, "c"), (1, "gone"), (9, "gone"))
        self.merge(table, 2, (1, "back"), (3, "gone"))
        assert self.names(table.read()) == {1: "back", 2: None}
        assert self.names(table.read(before=2)) == {2: None, 3: "c"}
        assert self.names(table.read(keys=table.spark.range(2, 4).toDF("appid"))) == {
            2: None
        }

    def test_committed_version_is_not_rewritten(self, table):
        self.merge(table, 0, (1, "a"))
        self.merge(table, 0, (1, "replayed"))
        assert self.names(table.read()) == {1: "a"}

    def test_uncommitted_version_is_ignored_and_can_be_retried(self, table, tmp_path):
        self.merge(table, 0, (1, "a"))
        self.merge(table, 1, (1, "b"), (2, "b"))
        (tmp_path / "0000000001.changes" / "_SUCCESS").unlink()
        assert (table.latest_version(), self.names(table.read())) == (0, {1: "a"})
        self.merge(table, 1, (1, "c"))
        assert self.names(table.read()) == {1: "c"}

    def test_read_scans_only_latest_snapshot_and_later_changes(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
        for version, row in enumerate([(1, "a"), (2, "b"), (1, "gone"), (3, "c")]):
            self.merge(table, version, row)
        assert self.names(table.read()) == {2: "b", 3: "c"}
        scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert scanned_dirs == {"0000000002.snapshot", "0000000003.changes"}


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "stats.csv"
    schema = StructType.fromDDL("positive bigint, negative bigint")
    path.write_text("negative,note,positive\n1,x,900\n")
    assert files.read_csv(spark, str(path), schema).collect() == [(900, 1)]
    with pytest.raises(ValueError, match="no column ccu"):
        files.read_csv(spark, str(path), schema.add("ccu", "long"))


def test_csv_types_are_inferred_from_all_cells(spark, tmp_path):
    columns = {
        "integers": ([" +7 ", "NA", "-3"], "bigint", [7, None, -3]),
        "one.decimal": (["1", "12.0", "null"], "double", [1, 12, None]),
        "too wide": ([str(2**63), "1", ""], "double", [2**63, 1, None]),
        "flags": (["TRUE", "false", "None"], "boolean", [True, False, None]),
        "not finite": (["1e999", "1", "nan"], "string", ["1e999", "1", None]),
        "suffixed": (["1d", "1", "n/a"], "string", ["1d", "1", None]),
        "missing": (["", "NaN", "NULL"], "string", [None] * 3),
    }
    cells, dtypes, values = zip(*columns.values(), strict=True)
    (tmp_path / "cells.csv").write_text(
        "\n".join(map(",".join, [columns, *zip(*cells, strict=True)]))
    )
    df = files.read_csv(spark, str(tmp_path / "cells.csv"))
    assert df.dtypes == list(
        zip(columns, dtypes, strict=True)
    ) and df.collect() == list(zip(*values, strict=True))


def test_log_table_reports_truncation(spark, caplog):
    for n_rows in (MAX_LOGGED_ROWS, MAX_LOGGED_ROWS + 1):
        log_table("numbers", spark.range(n_rows), logging.WARNING)
    assert ["only the first" in message for message in caplog.messages] == [False, True]
