"""Revenue forecasts against what was sold. The rows built here are made up for the tests."""

import datetime as dt

from shelfwise.plans import forecasts

SALES = "product string, date date, price double"


def test_few_sales(spark):
    rows = [("a", dt.date(2023, m, 5), 30.0) for m in range(1, 10)] + [
        ("new", dt.date(2023, 11, 1), 5.0), (None, dt.date(2023, 1, 1), 1.0), ("a", None, 1.0), ("b", dt.date(2023, 1, 1), None)]
    found = forecasts.revenue_forecast(spark.createDataFrame(rows, SALES)).orderBy("product", "month").collect()
    assert [tuple(r) for r in found] == [("a", f"2023-{m}", 30.0, 0.0) for m in (10, 11, 12)] + [
        ("new", "2023-10", 0.0, 0.0), ("new", "2023-11", 0.0, 5.0), ("new", "2023-12", 0.0, 0.0)]
    assert forecasts.revenue_forecast(spark.createDataFrame([], SALES)).count() == 0
