"""DuckDB statements stating what the analysts' tables return."""

from orderhouse.plans.oracle_parts import (
    CLEAN_CTE_SQL,
    CUSTOMER_SUMMARY_CTE_SQL,
    DIM_CUSTOMER_CTE_SQL,
    DIM_RESTAURANT_CTE_SQL,
    DIM_RIDER_CTE_SQL,
    FACT_CTE_SQL,
    RESTAURANT_SUMMARY_CTE_SQL,
    RIDER_SUMMARY_CTE_SQL,
    pct_sql,
)

ORDER_WIDE_MART_SQL = f"""
WITH {FACT_CTE_SQL}, {CUSTOMER_SUMMARY_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL},
{RIDER_SUMMARY_CTE_SQL}, {DIM_RIDER_CTE_SQL}, {RESTAURANT_SUMMARY_CTE_SQL}, {DIM_RESTAURANT_CTE_SQL},
c AS (SELECT * FROM dim_customer QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_name NULLS FIRST, home_city NULLS FIRST) = 1),
r AS (SELECT * FROM dim_rider QUALIFY row_number() OVER (
    PARTITION BY rider_id ORDER BY rider_name NULLS FIRST, vehicle NULLS FIRST) = 1),
s AS (SELECT * FROM dim_restaurant QUALIFY row_number() OVER (
    PARTITION BY restaurant_id ORDER BY restaurant_name NULLS FIRST) = 1)
SELECT order_id, order_date, f.city, f.cuisine_type, delivery_status, f.customer_id, f.rider_id, f.restaurant_id,
       grand_total, customer_name, home_city, customer_segment, rider_name, vehicle, rider_tier,
       restaurant_name, restaurant_tier
FROM fact f
LEFT JOIN c ON f.customer_id = c.customer_id
LEFT JOIN r ON f.rider_id = r.rider_id
LEFT JOIN s ON f.restaurant_id = s.restaurant_id
"""

CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH {CLEAN_CTE_SQL},
days AS (SELECT DISTINCT customer_id, order_date FROM clean WHERE customer_id IS NOT NULL),
totals AS (
    SELECT d.customer_id, d.order_date, count(*) AS orders, sum(c.grand_total) AS value
    FROM days d JOIN clean c ON c.customer_id = d.customer_id AND c.order_date <= d.order_date
    GROUP BY ALL
),
named AS (
    SELECT *, CASE WHEN value >= 10000 THEN 'VIP' WHEN value >= 3000 THEN 'Regular' ELSE 'New' END AS segment
    FROM totals
),
firsts AS (
    SELECT * FROM named
    QUALIFY row_number() OVER (PARTITION BY customer_id, segment ORDER BY order_date) = 1
)
SELECT customer_id, segment AS customer_segment, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS DATE) AS valid_to,
       orders AS total_orders, CAST(value AS DECIMAL(29,4)) AS lifetime_value
FROM firsts
"""

RESTAURANT_REPEAT_RATE_SQL = f"""
WITH {FACT_CTE_SQL},
o AS (SELECT restaurant_id, customer_id, order_month, order_datetime FROM fact
      WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL),
again AS (
    SELECT DISTINCT a.restaurant_id, a.customer_id, a.order_month
    FROM o a JOIN o b ON a.restaurant_id = b.restaurant_id AND a.customer_id = b.customer_id
    WHERE b.order_datetime > a.order_datetime AND b.order_datetime <= a.order_datetime + INTERVAL 720 HOUR
),
g AS (
    SELECT o.restaurant_id, o.order_month, count(DISTINCT o.customer_id) AS customers,
           count(DISTINCT again.customer_id) AS repeat_customers
    FROM o LEFT JOIN again ON o.restaurant_id = again.restaurant_id
        AND o.customer_id = again.customer_id AND o.order_month = again.order_month
    GROUP BY ALL
)
SELECT restaurant_id, order_month, customers, repeat_customers,
       {pct_sql('repeat_customers', 'customers')} AS repeat_rate_pct
FROM g
"""

LINKED_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT trim(customer_id, ' ') AS id,
           CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
                THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS number
    FROM delivery_customers WHERE trim(customer_id, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM accounts a JOIN accounts b ON a.number = b.number AND a.id <> b.id
),
reached AS (
    SELECT DISTINCT id AS a, id AS b FROM accounts
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""
