-- Customers by revenue: premium while all with more bring less than half of the total.
WITH customers AS (
    SELECT customer_name, count(*) FILTER (WHERE counted) AS deliveries,
           CAST(coalesce(sum(20000 + 500 * package_weight_kg) FILTER (WHERE counted), 0) AS DECIMAL(25, 2)) AS revenue
    FROM (SELECT *, coalesce(delivery_status = 'delivered' AND package_weight_kg > 0 AND package_weight_kg < 10000, false) AS counted
          FROM deliveries)
    GROUP BY customer_name
)
SELECT *, CASE WHEN deliveries < 2 THEN 'Ocasional'
               WHEN coalesce(sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                             - sum(revenue) OVER (PARTITION BY revenue), 0) < 0.5 * sum(revenue) OVER () THEN 'Premium'
               ELSE 'Regular' END AS customer_category
FROM customers
