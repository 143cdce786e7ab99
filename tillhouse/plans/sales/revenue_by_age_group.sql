SELECT
    CASE WHEN age BETWEEN 10 AND 109 THEN age // 10 * 10 END::INTEGER AS age_from,
    count(DISTINCT customer_id) AS customer_count, count(*) AS order_count, sum(usd) AS total_usd
FROM (SELECT *, year(order_day) - birth_year AS age FROM current_orders LEFT JOIN customer_profiles USING (customer_id))
GROUP BY age_from
