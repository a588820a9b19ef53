"""Tests that the scores of published models are unaffected by later fits or interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from launchcast.learning.models import BOOSTED, FAMILIES
from launchcast.plans.features.queries import PlainFeatures
from launchcast.plans.training import publishing
from launchcast.sources import storage
from launchcast.sources.workspace import Workspace
from tests.awkward_tables import game, record
from tests.support import assert_same_rows, run_sql_definition, write_tables

FAST_BOOSTED_FAMILY = replace(BOOSTED, default=replace(BOOSTED.default, n_rounds=8))


@pytest.fixture(scope="module")
def fitted(spark, tiny_dir):
    return publishing.fit_bundle(
        FAST_BOOSTED_FAMILY, PlainFeatures.load(spark, tiny_dir)
    )


@pytest.fixture
def registry(spark, tmp_path, fitted, monkeypatch):
    monkeypatch.setitem(FAMILIES, FAST_BOOSTED_FAMILY.name, FAST_BOOSTED_FAMILY)
    registry = publishing.get_registry(
        FAST_BOOSTED_FAMILY, Workspace(spark, str(tmp_path))
    )
    assert registry.versions() == [] and registry.publish(fitted) == 1
    return registry


def contents(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_version_persists_vocabulary_defaults_and_split(tiny_dir, registry, fitted):
    loaded = registry.load()
    assert (loaded.vocabulary, loaded.model.preprocessing) == (
        fitted.vocabulary,
        fitted.model.preprocessing,
    )
    defaults = (
        run_sql_definition(tiny_dir, "feature_defaults").sort_by("position").to_pydict()
    )
    assert list(loaded.defaults.items()) == list(
        zip(defaults["feature"], defaults["default_value"], strict=True)
    )
    assert_same_rows(loaded.split, run_sql_definition(tiny_dir, "stratified_folds"))


def test_publish_skips_version_claimed_by_concurrent_writer(
    registry, fitted, monkeypatch
):
    original_contents = contents(registry.path(1))
    monkeypatch.setattr(storage, "list_names", lambda *_: [])
    assert (
        registry.publish(fitted) == 2
        and contents(registry.path(1)) == original_contents
    )


def test_single_class_data_publishes_no_new_version(spark, tmp_path, registry):
    feeds = {
        "game_details": [game(n, n) for n in range(1, 9)],
        "game_stats": [record(1, 1, positive="9")],
    }
    assert (
        publishing.publish_model(
            spark, write_tables(tmp_path / "data", **feeds), str(tmp_path)
        ).count()
        == 1
    )
