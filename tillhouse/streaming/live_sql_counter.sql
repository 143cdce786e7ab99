SELECT
    arrival_day, count(*) AS record_count, count(*) - count(customer_id) AS null_customers,
    count(*) FILTER (replace(customer_id, ' ', '') = '') AS blank_customers
FROM records
GROUP BY arrival_day
