"""Merging of exports, export comparison, purchase pace and experiment groups on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.errors import RepeatedQuartileEdgesError
from retailscope.plans import runs
from retailscope.plans.drift import COLUMNS, export_drift
from retailscope.plans.experiment import split_evenly
from retailscope.plans.pace import observed_purchase_pace
from retailscope.plans.refresh import refresh_job
from tests.builders import labels, records

DAY = dt.datetime(2026, 5, 1)


def _new(spark, rows):
    """New records with file and line; each dict needs both."""
    places = [(i, r.pop("file_name"), r.pop("line_no")) for i, r in enumerate(rows)]
    made = records(spark, [{**r, "exported_at": DAY + dt.timedelta(days=i)} for i, r in enumerate(rows)])
    at = spark.createDataFrame([(DAY + dt.timedelta(days=i), f, n) for i, f, n in places], "exported_at timestamp_ntz, file_name string, line_no long")
    return made.join(at, "exported_at").drop("exported_at")


def test_refresh(spark, tmp_path):
    existing = records(spark, [
        {"customer_id": 1, "purchase_amount_usd": 10.0},
        {"customer_id": 2, "purchase_amount_usd": 20.0, "exported_at": DAY},
        {"customer_id": 2, "purchase_amount_usd": 25.0, "exported_at": DAY + dt.timedelta(days=1)},
        {"customer_id": 3, "purchase_amount_usd": 30.0, "frequency_of_purchases": " weekly"},
        {"customer_id": 4, "purchase_amount_usd": 40.0, "frequency_of_purchases": "Daily"},
    ])
    new = _new(spark, [
        {"customer_id": 1, "purchase_amount_usd": 60.0, "file_name": "b", "line_no": 2},
        {"customer_id": 1, "purchase_amount_usd": 70.0, "file_name": "b", "line_no": 10},
        {"customer_id": 1, "purchase_amount_usd": 80.0, "file_name": "a", "line_no": 99},
        {"customer_id": 2, "purchase_amount_usd": 90.0, "file_name": "b", "line_no": 3, "frequency_of_purchases": None},
        {"customer_id": 5, "purchase_amount_usd": 50.0, "file_name": "b", "line_no": 4, "discount_applied": "yes "},
        {"customer_id": None, "file_name": "b", "line_no": 5},
    ])
    run = refresh_job(new, existing, labels(spark), str(tmp_path))
    rows = run.customers.select("customer_id", "purchase_amount_usd", "frequency_of_purchases", "discount_flag", "is_new").collect()
    assert {tuple(r) for r in rows} == {
        (1, 70.0, "Monthly", 0, True), (2, 25.0, "Monthly", 0, False), (3, 30.0, "Weekly", 0, False), (5, 50.0, "Monthly", 1, True),
    }
    assert len(rows) == 4 and run.customers.columns == [*schema.ENRICHED_NAMES, "is_new"]
    assert run.changes == {"new": 1, "replaced": 1, "unchanged": 2}
    aside = run.set_aside.select("customer_id", "is_new").collect()
    assert Counter(map(tuple, aside)) == {(4, False): 1, (2, True): 1, (None, True): 1}
    with pytest.raises(RepeatedQuartileEdgesError):
        refresh_job(new.limit(0), records(spark, [{}, {}]), labels(spark), str(tmp_path))


def test_drift(spark):
    old = records(spark, [{"age": a, "color": c, "review_rating": float("nan")} for a, c in [(20, "Teal"), (30, "Teal"), (30, "Red"), (None, None)]])
    new = records(spark, [{"age": a, "color": c, "size": None} for a, c in [(20, "Red"), (40, "Red")]])
    rows = {r.column_name: r[1:] for r in export_drift(new, old).collect()}
    assert list(sorted(rows)) == sorted(COLUMNS)
    assert rows["age"] == pytest.approx((0, 0.25, 0.5, None))
    assert rows["color"][:3] == pytest.approx((0, 0.25, 2 / 3)) and rows["color"][3] in ("Red", "Teal")
    assert rows["size"] == (1.0, 0.0, None, None) and rows["review_rating"] == (0.0, 1.0, None, None)
    assert rows["season"] == (0.0, 0.0, 0.0, "Spring")
    swapped = {r.column_name: r.distance for r in export_drift(old, new).collect()}
    assert swapped == {name: pytest.approx(r[2]) for name, r in rows.items()}
    assert {tuple(r[1:]) for r in export_drift(new.limit(0), old.limit(0)).collect()} == {(None,) * 4}


def test_pace_across_and_within_days(spark):
    times = [DAY, DAY, DAY + dt.timedelta(hours=12), DAY + dt.timedelta(days=73), DAY + dt.timedelta(days=80)]
    rows = [{"customer_id": 1, "exported_at": t, "previous_purchases": p} for t, p in zip(times, [5, 5, 6, 10, 8], strict=True)]
    got = {r.label: r for r in observed_purchase_pace(records(spark, rows), labels(spark)).collect()}
    assert got["Monthly"][1:] == pytest.approx((12, 2, 1, 5, 0.2, 25.0))
    assert got["Weekly"][1:] == (52, 0, 0, 0, 0.0, None) and len(got) == 7


def test_groups_are_balanced_and_repeatable(spark):
    sizes = {(None, 1): 7, ("", 1): 1, ("Northvale", 1): 5_001, ("Northvale", 2): 4, ("Eastford", 2): 3}
    rows, next_id = [], 0
    for (place, score), n in sizes.items():
        rows += [(next_id + i, place, score) for i in range(n)]
        next_id += n
    people = spark.createDataFrame(rows, "customer_id long, location string, score int")
    groups = split_evenly(people, ["location", "score"]).cache()
    assert groups.count() == len(rows)
    halves = groups.groupBy("location", "score").agg(F.sum(F.when(F.col("withdraw"), 1).otherwise(-1)).alias("d")).collect()
    assert len(halves) == len(sizes) and all(abs(r.d) <= 1 for r in halves) and abs(sum(r.d for r in halves)) <= 1
    again = split_evenly(people.repartition(7, "score"), ["location", "score"])
    assert again.exceptAll(groups).isEmpty()
    early = groups.where("withdraw and score = 1 and customer_id between 8 and 2507").count()
    assert 1_100 < early < 1_400


def test_sunset_groups_cover_all_candidates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    groups = runs.promo_sunset_groups(spark, data_dir)
    assert groups.columns == ["customer_id", "location", "value_tier", "promo_dependency_score", "withdraw"]
    latest = runs.enrich_latest_customers(spark, data_dir)
    expected = latest.where("segment = 'Loyal Promo-Driven' and est_annual_revenue >= 1000 and previous_purchases >= 30")
    assert groups.count() == expected.count() == groups.join(expected, "customer_id").count() > 0
