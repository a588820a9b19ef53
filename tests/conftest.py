import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from launchcast.session import create_session
from tests.support import settings


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start Spark in an empty directory so Python workers cannot import the package, as on a cluster without it."""
    with chdir(tmp_path_factory.mktemp("spark")):
        return create_session(os.cpu_count(), {"spark.sql.shuffle.partitions": "8"})


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the sample dataset of about 100 games."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the sample dataset of about 1,000 games."""
    return sample_folder("sf0.01")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which merges small shuffles into one task and hides partition-boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
