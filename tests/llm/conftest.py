import pytest

from sales_mart.llm.workers import share_package


@pytest.fixture(autouse=True)
def workers_find_the_package(spark):
    share_package(spark)
