"""Forecast of late deliveries. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel

from emporion.operators.forecast import NAMES, NUMBERS, forecast_lateness, forecast_quality, learn_lateness, orders_at_purchase
from emporion.plans.jobs import late_delivery_forecast
from emporion.sources.store import TableStore

CUTOFF = "2020-01-01 00:00:00"
TRAITS = "order_id string, staged boolean, bought timestamp_ntz, delivered timestamp_ntz, was_late boolean, " + ", ".join(
    [f"{x} double" for x in NUMBERS] + [f"{x} string" for x in NAMES])


def orders(later: int = 0) -> list[tuple]:
    """Furniture and short promises are often late. ``later`` changes what happens from the cutoff on."""
    rnd, out = random.Random(4), []
    for i in range(1500):
        bought = dt.datetime(2019, 1, 1) + dt.timedelta(days=rnd.randrange(450))
        promised, category = rnd.gauss(0, 1), rnd.choice(["furniture", "toys", "books", None])
        late = rnd.random() < (0.5 if category == "furniture" else 0.05) * (2 if promised < 0 else 0.4)
        delivered = bought + dt.timedelta(days=rnd.randrange(5, 40))
        if delivered >= dt.datetime(2020, 1, 1) and later:
            delivered, late = (None, None) if i % 2 else (delivered + dt.timedelta(days=later), not late)
        out.append((f"o{i}", i % 50 != 0, bought, delivered, late, promised, None, 0.0, 0.1, category, "s1", None, "XX", "Mon"))
    return out


def test_forecast_ranks_late_orders_higher_and_knows_nothing_of_the_future(spark, tmp_path):
    found = []
    for later in (0, 9):
        traits = spark.createDataFrame(orders(later), TRAITS).repartition(3 + later)
        learn_lateness(traits, CUTOFF).save(str(tmp_path / f"model{later}"))
        forecast = forecast_lateness(traits, PipelineModel.load(str(tmp_path / f"model{later}")), CUTOFF)
        found.append({r.order_id: r.late_probability for r in forecast.collect()})
        if not later:
            rows, quality = forecast.collect(), forecast_quality(forecast).first()
    assert found[0] == found[1]
    assert set(found[0]) == {o[0] for o in orders() if o[1] and o[2] >= dt.datetime(2020, 1, 1)}
    late = [r.late_probability for r in rows if r.was_late]
    timely = [r.late_probability for r in rows if not r.was_late]
    right = sum((a > b) + (a == b) / 2 for a in late for b in timely) / (len(late) * len(timely))
    assert quality.ranked_right == pytest.approx(right) and right > 0.7
    assert (quality.orders, quality.late_orders) == (len(rows), len(late))
    assert abs(quality.mean_probability - quality.late_share) < 0.08


def test_nothing_to_learn_from(spark):
    traits = spark.createDataFrame([x for x in orders() if x[2] >= dt.datetime(2020, 1, 1)], TRAITS)
    model = learn_lateness(traits, CUTOFF)
    assert {round(r.late_probability, 2) for r in forecast_lateness(traits, model, CUTOFF).collect()} == {0.05}
    quality = forecast_quality(forecast_lateness(traits.limit(0), model, CUTOFF)).first()
    assert quality.orders == 0 and quality.ranked_right is None


def test_traits_of_bare_and_repeated_rows(spark):
    """An order without anything else, and a buyer, a product and a seller that stand in their tables twice."""
    day = "2020-01-{:02} 00:00:00".format
    o = spark.createDataFrame(
        [("a", "c", "delivered", day(1), day(9), day(8)), ("b", None, "canceled", None, None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string, order_estimated_delivery_date string")
    lines = spark.createDataFrame([("a", "p", "s", 1.0), ("a", "q", "s", 5.0)], "order_id string, product_id string, seller_id string, price double")
    goods = spark.createDataFrame([("q", "toys", 10), ("q", "toys", 10), ("p", "books", 10)], "product_id string, product_category_name string, product_weight_g long")
    buyers = spark.createDataFrame([("c", "XX", "00001")] * 2, "customer_id string, customer_state string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s", "YY", "00002")] * 2, "seller_id string, seller_state string, seller_zip_code_prefix string")
    places = spark.createDataFrame([("00001", 0.0, 0.0), ("00002", 0.0, 90.0)], "zip_code_prefix string, latitude double, longitude double")
    a, b = sorted(orders_at_purchase(o, lines, goods, buyers, sellers, places).collect())
    assert (a.category, a.seller, a.buyer_state, a.seller_state, a.was_late, a.staged) == ("toys", "s", "XX", "YY", True, True)
    assert a.distance == pytest.approx(6.371 * 3.14159265 / 2 - 1) and a.promised == -2.5
    assert not b.staged and all(b[x] is None for x in [*NUMBERS, *NAMES, "was_late"])


def test_job_stores_its_model_and_quality(spark, sf001):
    forecast = late_delivery_forecast(spark, sf001)
    report = TableStore(spark).read("reports", "late_delivery").first()
    assert report.ranked_right > 0.7 and report.orders == forecast.where("was_late IS NOT NULL").count()
    assert PipelineModel.load(report.model).stages
