"""Customer periods and monthly figures over small tables. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from retailscope.operators.history import customers_at, version_history
from retailscope.plans.monthly import monthly_kpi_history
from tests.builders import labels, records

START = dt.datetime(2026, 1, 30, 23, 0)


def test_periods_of_a_customer_with_many_versions(spark):
    rnd = random.Random(6)
    values = [None, float("nan"), 3.0, 4.0]
    rows = []
    for customer in [1] * 400 + list(range(2, 30)) * 3:
        at = START + dt.timedelta(minutes=rnd.randrange(8_000))
        # The rating follows from the time, so that rows of one time are copies.
        rating = values[(at.day * 7 + at.hour // 5) % 4]
        rows.append({"customer_id": customer, "exported_at": at, "review_rating": rating, "color": None})
    rows += rows[:50]
    rnd.shuffle(rows)

    expected = {}
    for row in sorted(rows, key=lambda r: r["exported_at"]):
        periods = expected.setdefault(row["customer_id"], [])
        if not periods or str(periods[-1][0]) != str(row["review_rating"]):
            periods.append((row["review_rating"], row["exported_at"]))
    got = {}
    history = version_history(records(spark, rows).repartition(5)).cache()
    for r in sorted(history.collect(), key=lambda r: (r.customer_id, r.version_no)):
        got.setdefault(r.customer_id, []).append((r.review_rating, r.valid_from, r.valid_to, r.version_no))
    for customer, periods in expected.items():
        ends = [start for _, start in periods[1:]] + [None]
        whole = [(*p, end, i) for i, (p, end) in enumerate(zip(periods, ends, strict=True), start=1)]
        assert str(got[customer]) == str(whole)

    moment = START + dt.timedelta(days=2)
    started = {c for c, periods in expected.items() if periods[0][1] <= moment}
    assert sorted(r.customer_id for r in customers_at(history, moment).collect()) == sorted(started)


def test_history_of_an_empty_table(spark):
    empty = records(spark, [{}]).limit(0)
    assert version_history(empty).collect() == []
    assert monthly_kpi_history(empty, labels(spark)).collect() == []


def test_months_by_hand(spark):
    january, march = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 31, 23, 59)
    risky = {"discount_applied": "Yes", "frequency_of_purchases": "Annually"}
    rows = [
        {"customer_id": 1, "exported_at": january, "purchase_amount_usd": 10.0, "review_rating": None, **risky},
        {"customer_id": 2, "exported_at": january, "purchase_amount_usd": 20.0, "review_rating": 3.0},
        # In March the median rating rises, which takes the first customer out of the risk.
        {"customer_id": 2, "exported_at": march, "purchase_amount_usd": 31.0, "review_rating": 5.0},
        {"customer_id": 3, "exported_at": march, "purchase_amount_usd": None, "review_rating": 4.5, **risky},
    ]
    got = [tuple(r) for r in monthly_kpi_history(records(spark, rows), labels(spark)).collect()]
    first = (2, 125.0, 50.0, 50.0, 1, 15.0)
    assert got == [
        (dt.date(2026, 1, 1), *first),
        (dt.date(2026, 2, 1), *first),
        (dt.date(2026, 3, 1), 3, 191.0, 33.0, 67.0, 0, 20.5),
    ]
