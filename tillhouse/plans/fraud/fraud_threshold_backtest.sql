WITH paced AS (
    SELECT
        order_id,
        CASE WHEN customer_id IS NULL OR order_ts IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY customer_id, order_hour) END
            AS pace
    FROM current_orders
),
judged AS (
    SELECT pace, is_fraud FROM paced JOIN verdicts USING (order_id)
),
counted AS (
    SELECT
        hourly_limit::INTEGER AS hourly_limit,
        (SELECT count(*) FROM judged WHERE pace > limits.hourly_limit) AS flagged_count,
        (SELECT count(*) FROM judged WHERE pace > limits.hourly_limit AND is_fraud) AS caught_count,
        (SELECT count(*) FROM judged WHERE pace <= limits.hourly_limit AND is_fraud) AS missed_count
    FROM generate_series(1, 12) AS limits (hourly_limit)
)
SELECT
    *, caught_count / nullif(flagged_count, 0) AS rule_precision,
    caught_count / nullif(caught_count + missed_count, 0) AS rule_recall
FROM counted
