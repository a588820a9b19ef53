import pytest

from launchcast.llm import corpus, skew
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def both_join_paths(request, spark, monkeypatch):
    """Run a test on the broadcast path, then on the shuffle path for tables too large to broadcast or fit in one task."""
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    with settings(spark, shuffle_conf if request.param == "shuffled" else {}):
        yield
