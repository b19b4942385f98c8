import pytest

from cartwheel.llm.workers import prepare_workers


@pytest.fixture(autouse=True)
def _prepared(spark):
    prepare_workers(spark)
