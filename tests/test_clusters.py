"""Clusters of customers against a plain k-means over all rows."""

from __future__ import annotations

import os

import numpy as np

from retailscope.operators.snapshot import latest_per_customer
from retailscope.plans.clusters import clusters_job
from retailscope.sources.tables import read_frequency_labels, read_shopper_records
from tests.builders import labels, records


def _best_cost(x: np.ndarray, k: int, starts: int = 15) -> float:
    rng, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        means = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            nearest = ((x[:, None] - means) ** 2).sum(2).argmin(1)
            means = np.array([x[nearest == i].mean(0) if (nearest == i).any() else means[i] for i in range(k)])
        best = min(best, ((x[:, None] - means) ** 2).sum(2).min(1).sum())
    return best


def test_clusters_of_a_whole_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    latest, known = latest_per_customer(read_shopper_records(spark, data_dir)), read_frequency_labels(spark, data_dir)
    run = clusters_job(latest, known, str(tmp_path))
    rows = latest.toPandas().merge(known.toPandas(), left_on="frequency_of_purchases", right_on="label", how="left")
    traits = rows[["previous_purchases", "purchases_per_year", "review_rating"]].astype(float)
    for answer in ("subscription_status", "discount_applied", "promo_code_used"):
        traits[answer] = (rows[answer] == "Yes").astype(float)
    x = ((traits - traits.mean()) / traits.std(ddof=0)).fillna(0).to_numpy()
    found = run.customers.toPandas().set_index("customer_id").loc[rows["customer_id"]]
    cluster = found["cluster"].to_numpy()
    means = np.array([x[cluster == i].mean(0) for i in range(1, 5)])
    distances = ((x[:, None] - means) ** 2).sum(2)
    own = distances[np.arange(len(x)), cluster - 1]
    assert np.allclose(found["squared_distance"], own)
    assert (distances.min(1) < own - 1e-9).mean() <= 0.001
    assert own.sum() <= 1.03 * _best_cost(x, 4)
    assert run.means.count() == 4 and sum(r["count"] for r in run.overlap.collect()) == len(rows)


def test_few_or_no_customers(spark, tmp_path):
    alike = clusters_job(records(spark, [{"review_rating": None}, {"review_rating": None}]), labels(spark), str(tmp_path))
    assert [tuple(r)[1:3] for r in alike.customers.collect()] == [(1, 0.0)] * 2
    assert clusters_job(records(spark, []), labels(spark), str(tmp_path)).customers.isEmpty()
