"""A small test catalog and a helper that tracks the join strategies used on game tables."""

import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from launchcast.sources.storage import materialize
from launchcast.sources.workspace import Workspace
from tests.awkward_tables import game, record
from tests.support import write_tables

N_GAMES = 40


def write_feeds(data_dir: Path) -> str:
    """Write synthetic game feeds with six distinct tag lists, a description per game and both label classes."""
    appids = range(1, N_GAMES + 1)
    return write_tables(
        data_dir,
        game_details=[
            game(n, n, short_description="castle siege" + " farm" * (n % 3))
            for n in appids
        ],
        game_stats=[
            record(n, n, positive="900", negative=str(900 * (n % 2))) for n in appids
        ],
        store_pages=[record(n, n, user_tags=[f"kind{n % 6}"]) for n in appids],
    )


def track_game_join_types(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> set[str]:
    """Return a set that accumulates the ``appid`` join strategies of every subsequent write, checkpoint or collect."""
    join_types = set()
    df_class = type(spark.range(0))
    original_write = Workspace.write

    def with_join_tracking(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            result = action(df)
            # Inspect the plan after the action so it includes the broadcast joins AQE chose at runtime.
            join_types.update(
                re.findall(
                    r"(\w+Join) \[appid#",
                    df._jdf.queryExecution().executedPlan().toString(),
                )
            )
            return result

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_join_tracking(getattr(df_class, name)))
    monkeypatch.setattr(
        Workspace,
        "write",
        lambda workspace, name, table: original_write(
            workspace, name, materialize(table)
        ),
    )
    return join_types
