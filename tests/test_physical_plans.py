"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from launchcast.cli import discover_commands
from launchcast.plans.inputs import load_catalog
from tests.support import settings

LAZY_QUERIES = [
    "list_games",
    "unpack_stats",
    "unpack_reviews",
    "resume_collection",
    "read_detail_lines",
    "ratio_histogram",
    "success_by_tag",
    "prerelease_correlations",
    "list_vocabularies",
    "encode_scenarios",
]


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(discover_commands()[name](spark, tiny_dir)),
    )


def test_catalog_deduplicates_map_side_and_joins_without_extra_shuffle(spark, tiny_dir):
    plan = get_physical_plan(load_catalog(spark, tiny_dir))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(appid#\d+L, \d+\).*\n.*WindowGroupLimit.*Partial",
                plan,
            )
        )
        == 4
    )
    assert plan.count("Exchange") == 4


def test_report_prunes_unused_feeds_and_columns(spark, tiny_dir):
    details_schema, stats_schema = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(discover_commands()["success_by_genre"](spark, tiny_dir)),
    )
    assert (
        "_description" not in details_schema
        and "release_date:struct<coming_soon:boolean>" in details_schema
    )
    assert (
        stats_schema
        == "struct<fetch_id:bigint,fetched_at:timestamp,appid:bigint,positive:string,negative:string>"
    )


def test_response_filters_are_pushed_down_and_json_is_parsed_once(spark, tiny_dir):
    plan = get_physical_plan(discover_commands()["unwrap_details"](spark, tiny_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(feed,details\).*status,200", plan)
    assert plan.count("parseJson") == 1
