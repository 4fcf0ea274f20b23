import pytest

from ratelock.llm import groups
from tests.support import setting


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with shuffle joins as if every summary were too large to broadcast."""
    if request.param == "shuffle":
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", -1)
    return request.param
