"""Small test corpora with edge-case rows. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from launchcast.sources.tables import create_local_df

type Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka to mi ren sol ba und ić ñe ver ou th".split()


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "a"),
    (9005, "\x00\x00 \x1c   İÉ 漢字 🎮🎮"),
    (9006, random_text(9006, 150_000)),
    (9007, "z" * 3000),
    (9008, random_text(9008, 70)),
    (9008, random_text(9008, 70)),
    (9009, random_text(9009, 70) + "\nfirst"),
    (9009, random_text(9009, 70) + "\nsecond"),
    (None, random_text(9008, 70)),
    (None, random_text(9010, 70)),
    (None, None),
    (-5, random_text(9010, 70)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def corpus_order(row: tuple) -> tuple:
    """Return the sort key for a corpus row. Rows with equal keys are duplicates of the same document."""
    doc_id, text = row
    return (
        doc_id is None,
        doc_id,
        (xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64,
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset that ignores order but preserves duplicate counts."""
    rows = df.select(*(columns or df.columns)).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )
