"""DuckDB statements stating what the data-quality reports return."""

from orderhouse.plans.oracle_parts import (
    AS_OF_SQL,
    CITY_LIST_SQL,
    CLEAN_CTE_SQL,
    RAW_COLUMNS_SQL,
    VALID_FILTER_SQL,
    pct_sql,
)

FAULT_PROFILE_SQL = f"""
WITH o AS (SELECT * FROM delivery_orders),
total AS (SELECT count(*) AS n FROM o),
checks AS (
    SELECT 'null_customer' AS "check", count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM o
    UNION ALL SELECT 'null_rider', count(*) FILTER (WHERE rider_id IS NULL) FROM o
    UNION ALL SELECT 'null_restaurant', count(*) FILTER (WHERE restaurant_id IS NULL) FROM o
    UNION ALL SELECT 'blank_key', count(*) FILTER (WHERE trim(customer_id, ' ') = ''
        OR trim(rider_id, ' ') = '' OR trim(restaurant_id, ' ') = '') FROM o
    UNION ALL SELECT 'padded_key', count(*) FILTER (WHERE
        (trim(customer_id, ' ') <> customer_id AND trim(customer_id, ' ') <> '')
        OR (trim(rider_id, ' ') <> rider_id AND trim(rider_id, ' ') <> '')
        OR (trim(restaurant_id, ' ') <> restaurant_id AND trim(restaurant_id, ' ') <> '')) FROM o
    UNION ALL SELECT 'missing_time', count(*) FILTER (WHERE order_datetime IS NULL) FROM o
    UNION ALL SELECT 'future_time', count(*) FILTER (WHERE order_datetime > {AS_OF_SQL}) FROM o
    UNION ALL SELECT 'bad_item_count', count(*) FILTER (WHERE item_count IS NULL OR item_count < 1) FROM o
    UNION ALL SELECT 'bad_total', count(*) FILTER (WHERE order_total IS NULL OR order_total < 0) FROM o
    UNION ALL SELECT 'bad_fee', count(*) FILTER (WHERE delivery_fee IS NULL OR delivery_fee < 0) FROM o
    UNION ALL SELECT 'invalid_city', count(*) FILTER (WHERE city IS NULL
        OR upper(trim(city, ' ')) NOT IN ({CITY_LIST_SQL})) FROM o
    UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE customer_rating IS NOT NULL
        AND NOT (customer_rating BETWEEN 1 AND 5)) FROM o
    UNION ALL SELECT 'repeated_order_id', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT * FROM o))
)
SELECT "check", CAST(rows AS BIGINT) AS rows, {pct_sql('rows', 'n')} AS share_pct
FROM checks, total
"""

REJECTED_ORDERS_SQL = f"""
WITH {CLEAN_CTE_SQL},
invalid AS (
    SELECT {RAW_COLUMNS_SQL},
           CASE WHEN customer_id IS NULL OR rider_id IS NULL OR restaurant_id IS NULL
                THEN 'missing_key' ELSE 'bad_time' END AS reject_reason
    FROM delivery_orders WHERE NOT ({VALID_FILTER_SQL})
),
losers AS (
    SELECT {RAW_COLUMNS_SQL}, 'superseded' AS reject_reason FROM ranked WHERE rn > 1
)
SELECT * FROM invalid UNION ALL SELECT * FROM losers
"""

UNKNOWN_CATEGORIES_SQL = """
WITH stacked AS (
    SELECT 'cuisine_type' AS column_name, trim(cuisine_type, ' ') AS value FROM delivery_orders
    UNION ALL SELECT 'payment_method', trim(payment_method, ' ') FROM delivery_orders
    UNION ALL SELECT 'delivery_status', trim(delivery_status, ' ') FROM delivery_orders
)
SELECT column_name, value, count(*) AS rows
FROM stacked
WHERE value IS NULL OR NOT (
    (column_name = 'cuisine_type' AND value IN ('Filipino', 'BBQ & Grill', 'Fast Food', 'Chinese',
        'Japanese', 'Korean', 'Western', 'Seafood', 'Desserts'))
    OR (column_name = 'payment_method' AND value IN ('GCash', 'Maya', 'Credit Card',
        'Cash on Delivery', 'ShopeePay'))
    OR (column_name = 'delivery_status' AND value IN ('Delivered', 'Cancelled', 'Failed Delivery',
        'Returned to Rider')))
GROUP BY column_name, value
"""

ORPHAN_FACT_KEYS_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT 'customer' AS key_type, customer_id AS key_value, count(*) AS orders FROM clean
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
    SELECT customer_id FROM delivery_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'rider', rider_id, count(*) FROM clean
WHERE rider_id IS NOT NULL AND rider_id NOT IN (
    SELECT rider_id FROM delivery_riders WHERE rider_id IS NOT NULL)
GROUP BY rider_id
UNION ALL
SELECT 'restaurant', restaurant_id, count(*) FROM clean
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (
    SELECT restaurant_id FROM delivery_restaurants WHERE restaurant_id IS NOT NULL)
GROUP BY restaurant_id
"""

DUPLICATE_MASTER_KEYS_SQL = """
SELECT 'customers' AS master, customer_id AS key_value, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS versions
FROM (SELECT customer_id, customer_name, city, phone, signup_date, count(*) AS n
      FROM delivery_customers GROUP BY ALL)
GROUP BY customer_id HAVING sum(n) > 1
UNION ALL
SELECT 'riders', rider_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT rider_id, rider_name, city, vehicle, count(*) AS n FROM delivery_riders GROUP BY ALL)
GROUP BY rider_id HAVING sum(n) > 1
UNION ALL
SELECT 'restaurants', restaurant_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT restaurant_id, restaurant_name, cuisine_type, city, count(*) AS n
      FROM delivery_restaurants GROUP BY ALL)
GROUP BY restaurant_id HAVING sum(n) > 1
"""
