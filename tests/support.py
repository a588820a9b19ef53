"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from launchcast.plans import statements
from launchcast.sources.schemas import TABLES
from launchcast.sources.tables import create_local_df


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class FileStreamHarness:
    """Manages a file stream's input and output directories and appends files to its source table."""

    def __init__(
        self, base_dir: Path, name: str, **static_rows: Iterable[Mapping]
    ) -> None:
        self.data_dir = write_tables(base_dir / "data", **static_rows)
        self.out_dir = str(base_dir / "out")
        self._table = base_dir / "data" / f"{name}.parquet"
        self._table.unlink()
        self._table.mkdir()

    def add(self, rows: pa.Table) -> None:
        pq.write_table(
            rows, self._table / f"{len(list(self._table.iterdir()))}.parquet"
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        [commits_dir] = Path(self.out_dir).glob("progress/*/commits")
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(
        spark, enumerate(values), f"number int, value {data_type}"
    ).repartition(2)
    return [
        row[1] for row in sorted(df.select("number", function(col("value"))).collect())
    ]


def collect_by_key(df: DataFrame, key: str = "appid") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB."""
    return run_sql(data_dir, statements.build_sql_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts with {list(expected_row.values())[:2]}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, int | float | Decimal):
            return 0, round(float(value), 6)
        return 1, str(value.timestamp() if isinstance(value, datetime) else value)

    return sorted(
        table.to_pylist(maps_as_pydicts="strict"),
        key=lambda row: [*map(sort_key, row.values())],
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
