SELECT batch_id, record_count, count(line_no) AS line_count, count(item_id) AS matched_lines, sum(usd) AS total_usd
FROM (SELECT batch_id, count(*) AS record_count FROM records WHERE NOT in_silver GROUP BY batch_id)
LEFT JOIN order_lines USING (batch_id)
GROUP BY batch_id, record_count
