SELECT
    order_id, payment_method, total_amount, avg(total_amount) OVER peers AS mean_amount,
    (total_amount - avg(total_amount) OVER peers) / stddev_samp(total_amount) OVER peers AS z_score
FROM current_orders
WHERE isfinite(total_amount)
WINDOW peers AS (PARTITION BY payment_method)
QUALIFY min(total_amount) OVER peers < max(total_amount) OVER peers AND abs(z_score) > 3
