"""Tests that streaming results match batch results regardless of row order, micro-batch boundaries and replays."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from launchcast.sources import keyed_table, storage, tables
from launchcast.streaming.crawl import (
    stream_accepted_details,
    stream_complete_games,
    stream_fetch_failures,
)
from launchcast.streaming.genres import stream_genre_success
from launchcast.streaming.reviews import stream_recent_reviews
from tests.awkward_tables import EDGE_CASE_TABLES, envelope, game, record, responses
from tests.support import (
    FileStreamHarness,
    arrow_table,
    assert_same_rows,
    run_sql_definition,
    read_table_rows,
    write_tables,
)

STREAMS = [
    (stream_accepted_details, "responses"),
    (stream_complete_games, "responses"),
    (stream_fetch_failures, "responses"),
    (stream_genre_success, "game_stats"),
    (stream_recent_reviews, "user_reviews"),
]


@pytest.mark.parametrize(("job", "name"), STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_and_replay(
    spark, tiny_dir, tmp_path, monkeypatch, job, name
):
    monkeypatch.setattr(tables, "MAX_FILES_PER_BATCH", 1)
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 1)
    rows_by_table = {
        table: (
            EDGE_CASE_TABLES[table]
            if table == "user_reviews"
            else read_table_rows(tiny_dir, table)
        )
        for table in (name, "game_details")
    }
    expected = run_sql_definition(
        write_tables(tmp_path / "whole", **rows_by_table), job.__name__
    )

    shuffled_rows = random.Random(8).sample(
        rows_by_table[name] * 2, 2 * len(rows_by_table[name])
    )
    harness = FileStreamHarness(
        tmp_path, name, game_details=rows_by_table["game_details"]
    )
    harness.add(arrow_table(name, shuffled_rows[0::3]))
    harness.add(arrow_table(name, shuffled_rows[1::3]))
    job(spark, harness.data_dir, harness.out_dir)
    harness.forget_last_commit()
    harness.add(arrow_table(name, shuffled_rows[2::3]))
    assert_same_rows(job(spark, harness.data_dir, harness.out_dir), expected)


def test_late_response_does_not_restore_deleted_game(spark, tmp_path):
    response_rows = responses(
        (1, "details", 5, 200, envelope(1, name="first")),
        (1, "details", 9, 200, envelope(1, success=False)),
        (1, "details", 7, 200, envelope(1, name="late")),
        (1, "details", 9, 200, envelope(1, name="back")),
    )
    harness = FileStreamHarness(tmp_path, "responses")
    actual = []
    for response in response_rows:
        harness.add(arrow_table("responses", [response]))
        actual.append(
            [
                row.name
                for row in stream_accepted_details(
                    spark, harness.data_dir, harness.out_dir
                ).collect()
            ]
        )
    assert actual == [["first"], [], [], ["back"]]


def test_label_change_retracts_previous_counts(spark, tmp_path):
    records = [
        record(1, 1),
        record(1, 2, at=2, positive="900"),
        record(1, 3, at=4, negative="9"),
        record(1, 4, at=3),
    ]
    harness = FileStreamHarness(
        tmp_path, "game_stats", game_details=[game(1, 1, genres=["RPG", "RPG"])]
    )
    actual = []
    for stats_record in records:
        harness.add(arrow_table("game_stats", [stats_record]))
        actual += stream_genre_success(
            spark, harness.data_dir, harness.out_dir
        ).collect()
    assert actual == [
        ("RPG", 2, 0, 2, 0),
        ("RPG", 2, 2, 0, 1),
        ("RPG", 2, 0, 0, 0),
        ("RPG", 2, 0, 0, 0),
    ]


def test_micro_batch_cleans_up_temp_files(spark, tmp_path, monkeypatch):
    # Other applications may write to the shared folder, so redirect temp files to this application's checkpoint dir.
    storage.shared_folder(spark)
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: spark.sparkContext.getCheckpointDir()
    )

    def list_temp_files() -> set[Path]:
        return set(Path(urlparse(storage.shared_folder(spark)).path).rglob("part-*"))

    harness = FileStreamHarness(
        tmp_path, "game_stats", game_details=[game(1, 1, genres=["RPG"])]
    )
    files_before = list_temp_files()
    harness.add(arrow_table("game_stats", [record(1, 1, positive="900")]))
    assert (
        stream_genre_success(spark, harness.data_dir, harness.out_dir).count() == 1
        and list_temp_files() <= files_before
    )
