WITH weeks AS (
    SELECT
        customer_id, date_trunc('week', order_day)::DATE AS order_week,
        min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT
    cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS weeks_after, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, order_week, cohort_size
