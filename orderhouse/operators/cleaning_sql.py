"""DuckDB statements stating what the cleaning steps return (see
``orderhouse.plans.oracle_parts``)."""

from orderhouse.plans.oracle_parts import AS_OF_SQL, CITY_LIST_SQL

REQUIRE_KEYS_SQL = """
SELECT * FROM delivery_orders
WHERE customer_id IS NOT NULL AND rider_id IS NOT NULL AND restaurant_id IS NOT NULL
"""

REJECT_FUTURE_SQL = f"""
SELECT * FROM delivery_orders
WHERE order_datetime IS NOT NULL AND order_datetime <= {AS_OF_SQL}
"""

NORMALIZE_KEYS_SQL = """
SELECT order_id,
       nullif(trim(customer_id, ' '), '') AS customer_id,
       nullif(trim(rider_id, ' '), '') AS rider_id,
       nullif(trim(restaurant_id, ' '), '') AS restaurant_id
FROM delivery_orders
"""

CITY_ALLOW_LIST_SQL = f"""
SELECT city AS raw_city,
       CASE WHEN upper(trim(city, ' ')) IN ({CITY_LIST_SQL}) THEN trim(city, ' ')
            ELSE 'Unknown' END AS city,
       count(*) AS rows
FROM delivery_orders
GROUP BY city
"""

TRIM_TEXT_SQL = """
WITH stacked AS (
    SELECT 'cuisine_type' AS column_name, cuisine_type AS raw_value FROM delivery_orders
    UNION ALL SELECT 'payment_method', payment_method FROM delivery_orders
    UNION ALL SELECT 'delivery_status', delivery_status FROM delivery_orders
)
SELECT column_name, raw_value, trim(raw_value, ' ') AS trimmed_value, count(*) AS rows
FROM stacked
GROUP BY column_name, raw_value
"""

CLAMP_MEASURES_SQL = """
SELECT order_id,
       CAST(greatest(coalesce(item_count, 1), 1) AS INTEGER) AS item_count,
       CAST(greatest(coalesce(order_total, 0), 0) AS DECIMAL(18,4)) AS order_total,
       CAST(greatest(coalesce(delivery_fee, 0), 0) AS DECIMAL(18,4)) AS delivery_fee,
       CAST(greatest(coalesce(order_total, 0), 0) + greatest(coalesce(delivery_fee, 0), 0)
            AS DECIMAL(19,4)) AS grand_total
FROM delivery_orders
"""

VALIDATE_RATING_SQL = """
SELECT customer_rating AS raw_rating,
       CASE WHEN customer_rating BETWEEN 1 AND 5
            THEN CAST(round(CAST(CAST(customer_rating AS VARCHAR) AS DECIMAL(38,18)), 1)
                 AS DECIMAL(2,1)) END AS customer_rating,
       count(*) AS rows
FROM delivery_orders
GROUP BY customer_rating
"""

BRONZE_ORDERS_SQL = "SELECT * FROM delivery_orders"
