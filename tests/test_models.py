"""Models: held-out accuracy of the classifier and the forecast against a direct fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.plans import models
from contrail.schema import FLIGHT_TABLE_SCHEMA
from contrail.sources.tables import flights as read_flights


def test_classifier_beats_chance_on_held_out_rows(spark):
    # Made-up flights in which carrier "LL" is late far more often than "OK".
    rows = []
    rng = np.random.default_rng(3)
    for i in range(4000):
        carrier = "LL" if i % 2 else "OK"
        late = rng.random() < (0.8 if carrier == "LL" else 0.1)
        rows.append((1 + i % 7, dt.date(2008, 1 + i % 12, 1 + i % 28), carrier, i, "AAA", "BBB",
                     600 + (i % 12) * 100, 0.0, 900, 30.0 if late else -5.0))
    flights = spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA)
    _, metrics = models.train_late_arrival_model(flights)
    m = metrics.first()
    assert m.test_rows > 500 and m.train_rows > 2000
    assert m.auc > 0.8
    assert m.accuracy > m.majority_accuracy


def flight(day, origin, dest, arr_delay, dep_time=900, dep_delay=0.0):
    return (1, day, "AA", 1, origin, dest, dep_time, dep_delay, 1000, arr_delay)


def test_forecast_uses_all_months_and_targets_the_month_after_the_last(spark):
    # Made-up flights: a route whose delays fell for 14 months, and one last flown long before.
    rows = [flight(dt.date(2008 + m // 12, 1 + m % 12, 5), "AAA", "BBB", 30.0 - 2 * m) for m in range(14)]
    rows += [flight(dt.date(2008, 2, 3), "AAA", "CCC", 8.0)]
    got = {r.dest: r for r in models.route_forecasts(spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA)).collect()}
    assert {(r.forecast_year, r.forecast_month) for r in got.values()} == {(2009, 3)}
    t = np.arange(14.0)
    spread = ((t - t.mean()) ** 2).sum()
    slope = -2 * spread / (spread + 12)
    assert got["BBB"].forecast_arr_delay == pytest.approx(30 - 2 * t.mean() + slope * (14 - t.mean()))
    assert got["BBB"].months == 14
    assert got["CCC"].forecast_arr_delay == pytest.approx(8.0)


def test_forecast_covers_every_route(spark, small_dir):
    flights = read_flights(spark, small_dir)
    routes = flights.where("dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL")
    assert models.route_forecasts(flights).count() == routes.select("origin", "dest").distinct().count()


def test_scheduled_hour_crosses_midnight(spark):
    rows = [(20, 45.0), (1305, 10.0), (2400, None), (900, None)]
    df = spark.createDataFrame(rows, "t int, d double")
    got = [r[0] for r in df.select(models.scheduled_hour(F.col("t"), F.col("d"))).collect()]
    assert got == [23, 12, 0, 9]
