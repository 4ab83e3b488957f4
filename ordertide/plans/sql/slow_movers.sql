-- uses: sales
SELECT
    product_code,
    list(order_ts ORDER BY order_ts)[-2] AS previous_sale_date,
    max(order_ts) AS last_sale_date,
    floor(epoch(last_sale_date - previous_sale_date) / 86400)::INT AS days_since_last_sale,
    count(*) AS total_orders,
    sum(order_quantity)::DOUBLE AS total_quantity_sold
FROM sales
GROUP BY product_code
HAVING days_since_last_sale >= 60
