"""Tests that the predictions of released models are unaffected by later changes to the staged run."""

import shutil
from dataclasses import replace

import numpy as np
import pytest
from launchcast.learning.models import BOOSTED, FAMILIES, FOREST
from launchcast.plans.training import releases
from launchcast.sources.workspace import MissingOutputError, Workspace
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("releases") / releases.STABILITY_DIR


@pytest.fixture(scope="module", autouse=True)
def stability(spark, tiny_dir, out):
    """Write two releases, fitted on different splits, to ``out``. The second matches the staged run."""
    fast_overrides = (FOREST, {"n_trees": 20, "max_depth": 2}), (
        BOOSTED,
        {"n_rounds": 4, "learning_rate": 0.9},
    )
    with pytest.MonkeyPatch.context() as patch:
        for family, settings in fast_overrides:
            patch.setitem(
                FAMILIES,
                family.name,
                replace(family, default=replace(family.default, **settings)),
            )
        return releases.verdict_stability(spark, tiny_dir, str(out.parent)).toPandas()


@pytest.fixture
def copied(spark, out, tmp_path):
    """Return a workspace containing only a copy of the releases."""
    shutil.copytree(out / releases.RELEASES_DIR, tmp_path / releases.RELEASES_DIR)
    return Workspace(spark, str(tmp_path))


def test_release_preserves_split_after_run_is_resplit(tiny_dir, copied):
    assert_same_rows(
        releases.get_releases(copied).load(1).split,
        run_sql_definition(tiny_dir, "stratified_folds"),
    )


def test_unchanged_models_are_not_released_again(spark, tiny_dir, out):
    release_rows = (
        releases.release_models(spark, tiny_dir, str(out))
        .select("release", "model", "is_current")
        .collect()
    )
    assert release_rows == [
        (version, name, version == 2) for version in (1, 2) for name in FAMILIES
    ]


def test_compare_releases_raises_for_first_release(spark, tiny_dir, copied):
    with pytest.raises(MissingOutputError, match="no release before number 1"):
        releases.compare_releases(spark, tiny_dir, copied.folder, later=1)
