"""The queries built on global positions give the same answers with adaptive execution off
and an odd number of shuffle partitions (their correctness must not rest on AQE)."""

import pytest

from oracle import assert_same_bag
from sales_mart.plans import customers, orders, sellers


@pytest.fixture
def plain_execution(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("module,query", [
    (customers, "customer_order_sequence"), (customers, "customer_address_history"),
    (customers, "customer_rfm"), (customers, "customer_repeat_interval_by_state"),
    (sellers, "seller_rank_in_state"), (orders, "fulfillment_stage_durations"),
])
def test_same_answer_without_adaptive_execution(spark, sf_small, plain_execution, module, query):
    assert_same_bag(getattr(module, query)(spark, sf_small), sf_small, getattr(module, query.upper() + "_SQL"))
