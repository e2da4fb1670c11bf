"""Scoring, repair, comparison and likeness of customers. All values are made up for the tests."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.errors import RepeatedQuartileEdgesError
from retailscope.operators.enrich import enrich
from retailscope.operators.repair import repair_records
from retailscope.plans import jobs, runs
from retailscope.plans.cube import cube_slice, dashboard_cube
from retailscope.plans.promo_effect import promo_effect
from tests.builders import FREQUENCIES, labels, records


def _base_rows(n: int = 28) -> list[dict]:
    return [
        {"purchase_amount_usd": 20.0 + 9 * i, "previous_purchases": i, "frequency_of_purchases": FREQUENCIES[i % 7][0], "review_rating": 3.0 + i % 2}
        for i in range(n)
    ]


def test_new_customers_are_scored_by_the_base(spark):
    base = records(spark, _base_rows())
    # The base scored against itself is the enrichment.
    out = tempfile.mkdtemp(prefix="retailscope-scoring-")
    raw = base.select(*schema.RAW_NAMES)
    same = jobs.base_scoring_job(raw, base, labels(spark), out)
    assert same.exceptAll(enrich(base, labels(spark))).isEmpty() and same.count() == 28

    new = [
        {"purchase_amount_usd": 5000.0, "previous_purchases": 100, "frequency_of_purchases": "Weekly", "review_rating": None},
        {"purchase_amount_usd": 5000.0, "previous_purchases": 100, "frequency_of_purchases": "Weekly", "review_rating": None},
        {"frequency_of_purchases": "Daily"},
        {"frequency_of_purchases": None},
    ]
    scored = jobs.base_scoring_job(records(spark, new).select(*schema.RAW_NAMES), base, labels(spark), out).collect()
    assert [(r.value_tier, r.review_rating, r.loyalty_index_a > 1) for r in scored] == [("Premium", 3.5, True)] * 2
    with pytest.raises(RepeatedQuartileEdgesError):
        jobs.base_scoring_job(raw, records(spark, [{}] * 5), labels(spark), out)


def test_repair_changes_case_and_spaces_only(spark):
    rows = [
        {"gender": " FEMALE", "category": "clothing", "season": "fall ", "subscription_status": "yes", "frequency_of_purchases": " MONTHLY "},
        {"gender": "F", "category": None, "season": "Fall\t", "promo_code_used": "N0", "frequency_of_purchases": "Daily"},
        {"frequency_of_purchases": None},
        # The Kelvin sign isn't the letter K.
        {"frequency_of_purchases": "WeeKly"},
        {},
        {},
    ]
    df = records(spark, rows)
    fixed = repair_records(df, labels(spark))
    found = fixed.orderBy("customer_id").collect()
    assert [(r.repaired_fields, r.is_mapped) for r in found] == [(5, True), (0, False), (0, False), (0, False), (0, True), (0, True)]
    first = found[0]
    assert (first.gender, first.category, first.season, first.subscription_status, first.frequency_of_purchases) == ("Female", "Clothing", "Fall", "Yes", "Monthly")
    again = repair_records(fixed.select(*df.columns), labels(spark))
    assert again.drop("repaired_fields").exceptAll(fixed.drop("repaired_fields")).isEmpty()
    assert again.where("repaired_fields > 0").isEmpty()
    alike = spark.createDataFrame([("weekly", 50), ("Weekly", 52)], schema.FREQUENCY_LABELS_SCHEMA)
    texts = [{"frequency_of_purchases": t} for t in ("weekly", "Weekly", "WEEKLY")]
    found = repair_records(records(spark, texts), alike).orderBy("customer_id").collect()
    assert [r.frequency_of_purchases for r in found] == ["weekly", "Weekly", "Weekly"]


def test_export_repair_keeps_every_record(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fixed, parsed = runs.repair_customer_export(spark, folder), runs.load_customer_csv(spark, folder)
    assert fixed.count() == parsed.count()
    untouched = [c for c in schema.RAW_NAMES if c in ("customer_id", "age", "item_purchased", "review_rating", "location")]
    assert fixed.select(untouched).exceptAll(parsed.select(untouched)).isEmpty()
    unknown = fixed.where("not is_mapped").select("frequency_of_purchases").distinct().collect()
    assert {r[0] for r in unknown} <= {"Daily", "Twice a Year", None}


def test_new_customers_of_an_export(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scored, parsed = runs.score_new_customers(spark, folder), runs.load_customer_csv(spark, folder)
    known = [label for label, _ in FREQUENCIES]
    assert scored.columns == list(schema.ENRICHED_NAMES)
    assert scored.count() == parsed.where(F.col("frequency_of_purchases").isin(known)).count()
    assert scored.where("segment is null and loyalty_index_a is not null").isEmpty()


def test_promo_effect_by_hand(spark):
    promo = {"promo_code_used": "Yes"}
    rows = [
        {"purchase_amount_usd": 10.0, **promo},
        {"purchase_amount_usd": 40.0, **promo},
        {"purchase_amount_usd": 20.0},
        {"purchase_amount_usd": 50.0, "review_rating": float("nan")},
        {"purchase_amount_usd": 7.0, "gender": None, **promo},
        {"purchase_amount_usd": 9.0, "gender": None},
        {"purchase_amount_usd": 99.0, "age": 20, **promo},
        {"purchase_amount_usd": None, **promo},
    ]
    found = {r.measure: tuple(r)[1:] for r in promo_effect(records(spark, rows), labels(spark)).collect()}
    assert found["purchase_amount_usd"] == pytest.approx((3, 1, 19.0, (35 + 35 + 9) / 3, 19.0 - 79 / 3))
    assert found["review_rating"] == (4, 1, 4.0, 4.0, 0.0)
    alone = promo_effect(records(spark, rows[:2]), labels(spark)).collect()
    assert {tuple(r)[1:] for r in alone} == {(0, 2, None, None, None)}


def test_cube_slices_match_their_customers(spark):
    places = [{"location": ["Northvale", "Eastmoor", None][i % 3], "category": ["Clothing", "Footwear"][i % 2]} for i in range(28)]
    customers = enrich(records(spark, [a | b for a, b in zip(_base_rows(), places, strict=True)]), labels(spark)).cache()
    cube = dashboard_cube(customers).cache()
    assert cube.select("grouped_by").distinct().count() == 32
    assert cube.groupBy("grouped_by").agg(F.sum("customers").alias("n")).where("n != 28").isEmpty()
    for place in ("Northvale", None):
        rows = cube_slice(cube, by=["category"], location=place).collect()
        expected = customers.where(F.col("location").eqNullSafe(F.lit(place))).groupBy("category")
        expected = {(r.category, r.n, r.s) for r in expected.agg(F.count("*").alias("n"), F.sum("purchase_amount_usd").alias("s")).collect()}
        assert {(r.category, r.customers, r.spend_sum) for r in rows} == expected
    assert dashboard_cube(customers.limit(0)).collect() == []
