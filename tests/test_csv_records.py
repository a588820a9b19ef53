"""Tests comparing multi-split reads of third-party CSV exports with Python's csv reader. All data is synthetic."""

import csv
import io
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from launchcast.plans.inputs import load_catalog
from launchcast.sources import csv_records, files
from tests.support import settings

CSV_SCHEMA = StructType().add("a", "string").add("b", "string").add("c", "string")
SPLIT_BYTES = 400
BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def small_splits(spark, many_partitions):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        yield


def as_csv(rows: list, line_end: str) -> str:
    """Serialize rows with the given line ending. The writer uses CRLF so that it quotes fields containing CR or LF."""
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO(), lineterminator="\r\n").writerow(row)
        lines.append(buffer.getvalue()[:-2])
    return line_end.join(lines)


def random_rows(seed: int, n_rows: int) -> list[list[str]]:
    rng = random.Random(seed)
    tokens = [*"ab,\"'\\\n\r\t #é\U0001f3ae", BOM, "\r\n", "\n\n", '","', '"\n"', "NA"]
    return [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in CSV_SCHEMA]
        for _ in range(n_rows)
    ]


def reference_rows(text: str) -> Counter:
    _, *rows = filter(None, csv.reader(io.StringIO(text.removeprefix(BOM), newline="")))
    return Counter(tuple(field or None for field in row) for row in rows)


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize(
    ("start", "line_end", "end"), [("", "\n", "\n"), (BOM + "\r\n", "\r\n", "")]
)
def test_parallel_read_of_single_file_matches_stdlib_reader(
    spark, tmp_path, start, line_end, end
):
    plain_rows = [["1", "2", "3"]] * 200
    oversized_rows = [
        ["x", as_csv(plain_rows, "\n"), as_csv(random_rows(1, 60), "\r\n")],
        ["y" * 3 * SPLIT_BYTES, "", "\n"],
    ]
    rows = [
        CSV_SCHEMA.names,
        [],
        *random_rows(0, 300),
        *oversized_rows,
        [],
        CSV_SCHEMA.names,
        *plain_rows,
        ["", "", "last\r"],
    ]
    text = start + as_csv(rows, line_end) + end
    (tmp_path / "one.csv").write_bytes(text.encode())

    actual = (
        files.read_csv(spark, str(tmp_path / "one.csv"), CSV_SCHEMA)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in actual) == reference_rows(text)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


@pytest.mark.usefixtures("small_splits")
def test_splits_handle_quotes_in_unquoted_fields_and_mixed_line_endings(
    spark, tmp_path
):
    rng = random.Random(2)
    fields = ['5" disk', '"two\nlines"', 'a ""b', '"say ""\n"""', "plain", ' "x']
    lines = [
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(200)
    ]
    for name, file_lines in (
        ("first.csv", lines[:150]),
        ("second.csv", lines[150:]),
        ("no rows.csv", []),
    ):
        (tmp_path / name).write_bytes("".join(["a,b,c\n", *file_lines]).encode())
    assert Counter(files.read_csv(spark, str(tmp_path)).collect()) == reference_rows(
        "".join(["a,b,c\n", *lines])
    )


def test_preserves_column_names_and_types_of_pandas_windows_export(spark, tmp_path):
    path = str(tmp_path / "games.csv")
    pandas_df = pd.DataFrame({'a "b",\nc': [True, False], "is_successful": [1, None]})
    pandas_df.to_csv(path, lineterminator="\r\n", encoding="utf-8-sig")
    inferred_df = files.read_csv(spark, path)
    assert inferred_df.dtypes == [
        ("_c0", "bigint"),
        ('a "b",\nc', "boolean"),
        ("is_successful", "double"),
    ]
    assert sorted(inferred_df.collect()) == [(0, True, 1.0), (1, False, None)]
    explicit_schema_df = files.read_csv(
        spark, path, StructType.fromDDL("is_successful int")
    )
    assert explicit_schema_df.dtypes == [("is_successful", "int")] and set(
        explicit_schema_df.collect()
    ) == {(1,), (None,)}


def test_rejects_truncated_files_and_mismatched_headers_but_accepts_empty_file(
    spark, tmp_path
):
    file_contents = {
        "cut off": 'a,b,c\n1,"2\n3,4\n',
        "mixed/1": "a,b,c\n",
        "mixed/2": "c,b,a\n",
        "empty": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    for name, message in (
        ("cut off", "ends inside a quoted cell"),
        ("mixed", "different headers"),
    ):
        with pytest.raises(ValueError, match=message):
            files.read_csv(spark, str(tmp_path / name), CSV_SCHEMA)
    assert files.read_csv(spark, str(tmp_path / "empty"), CSV_SCHEMA).collect() == []


def test_shuffles_only_records_at_split_boundaries(spark, tmp_path, monkeypatch):
    text = as_csv(
        [CSV_SCHEMA.names, *[[n, "two\nlines", f"{n}, quoted"] for n in range(3000)]],
        "\r\n",
    )
    (tmp_path / "one.csv").write_bytes(text.encode())
    row_counts = []
    original_records = csv_records._records
    monkeypatch.setattr(
        csv_records,
        "_records",
        lambda *args: row_counts.append(args[0].count()) or original_records(*args),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(len(text) // 4)}):
        assert Counter(
            files.read_csv(spark, str(tmp_path / "one.csv"), CSV_SCHEMA).collect()
        ) == reference_rows(text)
    assert max(row_counts) < 30


def test_preserves_bom_at_start_of_data_record(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(f"{BOM}a,b,c\n{BOM}1,2,3\n".encode())
    assert files.read_csv(spark, str(tmp_path / "one.csv"), CSV_SCHEMA).collect() == [
        (f"{BOM}1", "2", "3")
    ]
