"""Durations and day boundaries do not depend on the session time zone: timestamps are
zone-less, so a zone with daylight saving must give the same answers as UTC."""

import pytest

from oracle import assert_same_bag
from sales_mart.plans import orders, reviews, sellers


@pytest.fixture
def dst_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("module,query", [
    (orders, "delivery_delay_by_state"), (orders, "fulfillment_stage_durations"),
    (orders, "overdue_open_orders"), (sellers, "seller_handover_lateness"),
    (sellers, "delivery_estimate_accuracy_by_seller"), (reviews, "review_answer_latency"),
])
def test_same_answer_in_a_daylight_saving_zone(spark, sf_medium, dst_zone, module, query):
    assert_same_bag(getattr(module, query)(spark, sf_medium), sf_medium, getattr(module, query.upper() + "_SQL"))
