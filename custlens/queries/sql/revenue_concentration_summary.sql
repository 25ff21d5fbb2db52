SELECT top_pct_of_customers, max(cumulative_revenue_pct) AS revenue_share_pct
FROM (SELECT unnest([5, 10, 20])::BIGINT AS top_pct_of_customers)
LEFT JOIN {revenue_concentration} ON cumulative_customer_pct <= top_pct_of_customers
GROUP BY ALL
