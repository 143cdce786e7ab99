PIVOT (
    SELECT strftime(order_hour, '%Y-%m-%d') AS window_day, strftime(order_hour, 'h%H') AS hour, 1 AS suspects
    FROM order_lines
    WHERE order_ts IS NOT NULL
    GROUP BY customer_id, order_hour
    HAVING count(*) > 6
)
ON hour IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING sum(suspects)::BIGINT
GROUP BY window_day
