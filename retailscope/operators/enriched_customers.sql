-- Enriched shopper rows in DuckDB SQL, as a chain of common table expressions
-- ending in `stats`, `index_median` and `enriched`: the reference statements
-- that the Spark enrichment is tested against. __SOURCE__ names the input
-- relation (the raw shopper records, or any relation with the same columns).
-- Quantiles are computed from row ranks with the interpolation
-- (hi_rank - pos) * lo + (pos - lo_rank) * hi at pos = (n - 1) * p.
WITH base AS (
  SELECT
    r.customer_id, r.age, r.gender, r.item_purchased, r.category, r.purchase_amount_usd,
    r.location, r.size, r.color, r.season,
    CASE WHEN isnan(r.review_rating) THEN NULL ELSE r.review_rating END AS rating_raw,
    r.subscription_status, r.shipping_type, r.discount_applied, r.promo_code_used,
    r.previous_purchases, r.payment_method, r.frequency_of_purchases, r.exported_at,
    CAST(r.discount_applied IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS discount_flag,
    CAST(r.promo_code_used IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS promo_flag,
    CAST(r.subscription_status IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS subscriber_flag,
    CAST(fl.purchases_per_year AS INTEGER) AS purchase_freq_annual
  FROM __SOURCE__ r
  LEFT JOIN frequency_labels fl ON r.frequency_of_purchases = fl.label
),
b2 AS (
  SELECT *,
    purchase_amount_usd * CAST(purchase_freq_annual AS DOUBLE) AS est_annual_revenue,
    discount_flag + promo_flag AS promo_dependency_score,
    CAST(discount_flag = 0 AND promo_flag = 0 AS INTEGER) AS organic_buyer
  FROM base
),
rating_ranked AS (
  SELECT rating_raw AS v, row_number() OVER (ORDER BY rating_raw) AS rn
  FROM b2 WHERE rating_raw IS NOT NULL
),
revenue_ranked AS (
  SELECT est_annual_revenue AS v, row_number() OVER (ORDER BY est_annual_revenue) AS rn
  FROM b2 WHERE est_annual_revenue IS NOT NULL
),
quantile_points AS (
  SELECT 'rating' AS col, 0.5::DOUBLE AS p, (SELECT count(*) FROM rating_ranked) AS n
  UNION ALL SELECT 'revenue', 0.25::DOUBLE, (SELECT count(*) FROM revenue_ranked)
  UNION ALL SELECT 'revenue', 0.5::DOUBLE, (SELECT count(*) FROM revenue_ranked)
  UNION ALL SELECT 'revenue', 0.75::DOUBLE, (SELECT count(*) FROM revenue_ranked)
),
quantile_pos AS (
  SELECT col, p, (n - 1) * p AS pos, floor((n - 1) * p) AS lo_i, ceil((n - 1) * p) AS hi_i
  FROM quantile_points WHERE n > 0
),
ranked_all AS (
  SELECT 'rating' AS col, v, rn FROM rating_ranked
  UNION ALL SELECT 'revenue', v, rn FROM revenue_ranked
),
quantile_vals AS (
  SELECT q.col, q.p, q.pos, q.lo_i, q.hi_i,
    max(CASE WHEN a.rn = q.lo_i + 1 THEN a.v END) AS lo_v,
    max(CASE WHEN a.rn = q.hi_i + 1 THEN a.v END) AS hi_v
  FROM quantile_pos q JOIN ranked_all a ON a.col = q.col AND a.rn IN (q.lo_i + 1, q.hi_i + 1)
  GROUP BY q.col, q.p, q.pos, q.lo_i, q.hi_i
),
quantiles AS (
  SELECT col, p,
    CASE WHEN lo_i = hi_i OR lo_v = hi_v THEN lo_v
         ELSE (hi_i - pos) * lo_v + (pos - lo_i) * hi_v END AS q
  FROM quantile_vals
),
stats AS (
  SELECT
    (SELECT q FROM quantiles WHERE col = 'rating') AS rating_median,
    min(previous_purchases) AS previous_min, max(previous_purchases) AS previous_max,
    min(purchase_freq_annual) AS freq_min, max(purchase_freq_annual) AS freq_max,
    min(est_annual_revenue) AS revenue_min,
    (SELECT q FROM quantiles WHERE col = 'revenue' AND p = 0.25) AS revenue_q1,
    (SELECT q FROM quantiles WHERE col = 'revenue' AND p = 0.5) AS revenue_q2,
    (SELECT q FROM quantiles WHERE col = 'revenue' AND p = 0.75) AS revenue_q3,
    max(est_annual_revenue) AS revenue_max
  FROM b2
),
scored AS (
  SELECT b2.*,
    coalesce(b2.rating_raw, s.rating_median) AS review_rating,
    (coalesce(b2.rating_raw, s.rating_median) - 2.5::DOUBLE) / 2.5::DOUBLE AS satisfaction_score,
    0.5::DOUBLE * (CAST(b2.previous_purchases - s.previous_min AS DOUBLE)
                   / CAST(NULLIF(s.previous_max - s.previous_min, 0) AS DOUBLE))
      + 0.35::DOUBLE * (CAST(b2.purchase_freq_annual - s.freq_min AS DOUBLE)
                   / CAST(NULLIF(s.freq_max - s.freq_min, 0) AS DOUBLE))
      + 0.15::DOUBLE * CAST(b2.subscriber_flag AS DOUBLE) AS loyalty_index_a,
    CAST(b2.previous_purchases - s.previous_min AS DOUBLE)
      / CAST(NULLIF(s.previous_max - s.previous_min, 0) AS DOUBLE) AS norm_previous,
    CAST(b2.purchase_freq_annual - s.freq_min AS DOUBLE)
      / CAST(NULLIF(s.freq_max - s.freq_min, 0) AS DOUBLE) AS norm_freq,
    (b2.est_annual_revenue - s.revenue_min) / NULLIF(s.revenue_max - s.revenue_min, 0) AS norm_revenue,
    CASE WHEN b2.est_annual_revenue <= s.revenue_q1 THEN 'Low'
         WHEN b2.est_annual_revenue <= s.revenue_q2 THEN 'Medium'
         WHEN b2.est_annual_revenue <= s.revenue_q3 THEN 'High'
         WHEN b2.est_annual_revenue > s.revenue_q3 THEN 'Premium' END AS value_tier
  FROM b2 CROSS JOIN stats s
),
index_ranked AS (
  SELECT loyalty_index_a AS v, row_number() OVER (ORDER BY loyalty_index_a) AS rn,
         count(*) OVER () AS n
  FROM scored WHERE loyalty_index_a IS NOT NULL
),
index_median AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v)
              ELSE (max(hi_i) - max(pos)) * min(v) + (max(pos) - max(lo_i)) * max(v) END AS m
  FROM (
    SELECT v, (n - 1) * 0.5::DOUBLE AS pos, floor((n - 1) * 0.5::DOUBLE) AS lo_i,
           ceil((n - 1) * 0.5::DOUBLE) AS hi_i, rn
    FROM index_ranked
  ) t
  WHERE rn = lo_i + 1 OR rn = hi_i + 1
),
enriched AS (
SELECT
  customer_id, age, gender, item_purchased, category, purchase_amount_usd, location, size,
  color, season, review_rating, subscription_status, shipping_type, discount_applied,
  promo_code_used, previous_purchases, payment_method, frequency_of_purchases,
  discount_flag, promo_flag, subscriber_flag, purchase_freq_annual, est_annual_revenue,
  promo_dependency_score, satisfaction_score, loyalty_index_a,
  0.4::DOUBLE * norm_revenue + 0.35::DOUBLE * satisfaction_score
    + 0.25::DOUBLE * (1.0::DOUBLE - CAST(promo_dependency_score AS DOUBLE) / 2.0::DOUBLE)
    AS loyalty_index_b,
  value_tier,
  CASE WHEN promo_dependency_score >= 1 AND satisfaction_score < 0.5::DOUBLE
            AND purchase_freq_annual <= 4 THEN 1 ELSE 0 END AS retention_risk,
  organic_buyer,
  CASE WHEN loyalty_index_a >= m.m AND organic_buyer = 1 THEN 'Loyal Organic'
       WHEN loyalty_index_a >= m.m AND organic_buyer = 0 THEN 'Loyal Promo-Driven'
       WHEN loyalty_index_a < m.m AND organic_buyer = 1 THEN 'Casual Organic'
       WHEN loyalty_index_a < m.m AND organic_buyer = 0 THEN 'Casual Promo-Driven' END AS segment,
  exported_at, norm_previous, norm_freq, norm_revenue
FROM scored LEFT JOIN index_median m ON TRUE
)
