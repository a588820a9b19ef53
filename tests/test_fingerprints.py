"""Tests for detecting changes to the source files of a persisted output."""

import os

import pytest

from launchcast.sources.fingerprints import NO_FILES, compute_fingerprints
from launchcast.sources.workspace import Workspace


def test_fingerprint_tracks_data_file_changes_and_ignores_marker_files(spark, tmp_path):
    feed_dir, fingerprints = tmp_path / "feed", []
    first_file = feed_dir / "day=1" / "a.parquet"
    second_file = feed_dir / "day=1" / "b.parquet"

    def has_new_fingerprint() -> bool:
        fingerprints.append(compute_fingerprints(spark, [str(feed_dir)])[str(feed_dir)])
        return fingerprints[-1] not in fingerprints[:-1]

    assert has_new_fingerprint() and fingerprints == [NO_FILES]
    first_file.parent.mkdir(parents=True)
    assert not has_new_fingerprint()
    for content, mtime in (("1", 1000), ("22", 1000), ("33", 1001)):
        first_file.write_text(content)
        os.utime(first_file, (mtime, mtime))
        assert has_new_fingerprint()
    first_file.rename(second_file)
    assert has_new_fingerprint()
    first_file.write_text("1")
    assert has_new_fingerprint()
    (feed_dir / "_SUCCESS").write_text("done")
    (feed_dir / ".notes").write_text("hidden")
    assert not has_new_fingerprint()


def test_output_is_stale_after_concurrent_source_change_or_interrupted_build(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    feed_path = tmp_path / "feed.csv"
    sources = [str(feed_path), str(tmp_path / "optional")]
    feed_path.write_text("1")
    assert workspace.changed_sources("table", sources) == sources

    with workspace.making("table", sources):
        feed_path.write_text("22")
        workspace.write("table", spark.range(1))
    assert workspace.changed_sources("table") == [str(feed_path)]

    with workspace.making("table", sources):
        workspace.write("table", spark.range(2))
    assert (
        workspace.changed_sources("table")
        == workspace.changed_sources("table", sources)
        == []
    )

    with pytest.raises(InterruptedError), workspace.making("table", sources[1:]):
        workspace.write("table", spark.range(3))
        raise InterruptedError
    assert workspace.changed_sources("table", sources) == sources
