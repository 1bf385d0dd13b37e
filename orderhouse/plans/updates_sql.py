"""DuckDB statements stating what the correction-extract jobs return."""

from orderhouse.plans.oracle_parts import CITY_LIST_SQL, CLEAN_CTE_SQL, RESTAURANT_SUMMARY_CTE_SQL, VALID_FILTER_SQL

_MERGED = (
    "order_id, order_datetime, order_date, order_month, order_hour, order_day_of_week, "
    "order_month_name, customer_id, rider_id, restaurant_id, city, cuisine_type, item_count, "
    "order_total, delivery_fee, grand_total, payment_method, delivery_status, customer_rating, "
    "extracted_at"
)
_MERGED_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _MERGED.split(", "))

MERGE_ORDER_UPDATES_SQL = f"""
WITH {CLEAN_CTE_SQL},
upd AS (
    SELECT
        order_id, order_datetime,
        CAST(order_datetime AS DATE) AS order_date,
        CAST(date_trunc('month', order_datetime) AS DATE) AS order_month,
        CAST(hour(order_datetime) AS SMALLINT) AS order_hour,
        strftime(order_datetime, '%a') AS order_day_of_week,
        rpad(strftime(order_datetime, '%B'), 9, ' ') AS order_month_name,
        nullif(trim(customer_id, ' '), '') AS customer_id,
        nullif(trim(rider_id, ' '), '') AS rider_id,
        nullif(trim(restaurant_id, ' '), '') AS restaurant_id,
        CASE WHEN upper(trim(city, ' ')) IN ({CITY_LIST_SQL}) THEN trim(city, ' ')
             ELSE 'Unknown' END AS city,
        trim(cuisine_type, ' ') AS cuisine_type,
        CAST(greatest(coalesce(item_count, 1), 1) AS INTEGER) AS item_count,
        CAST(greatest(coalesce(order_total, 0), 0) AS DECIMAL(18,4)) AS order_total,
        CAST(greatest(coalesce(delivery_fee, 0), 0) AS DECIMAL(18,4)) AS delivery_fee,
        CAST(greatest(coalesce(order_total, 0), 0) + greatest(coalesce(delivery_fee, 0), 0)
             AS DECIMAL(19,4)) AS grand_total,
        trim(payment_method, ' ') AS payment_method,
        trim(delivery_status, ' ') AS delivery_status,
        CASE WHEN customer_rating BETWEEN 1 AND 5
             THEN CAST(round(CAST(CAST(customer_rating AS VARCHAR) AS DECIMAL(38,18)), 1)
                  AS DECIMAL(2,1)) END AS customer_rating,
        extracted_at
    FROM order_updates WHERE {VALID_FILTER_SQL}
),
candidates AS (
    SELECT *, CAST(NULL AS TIMESTAMP) AS extracted_at FROM clean
    UNION ALL SELECT * FROM upd
),
ranked2 AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_datetime DESC, order_total DESC, extracted_at DESC NULLS LAST, {_MERGED_TIEBREAK}
    ) AS rn2
    FROM candidates
)
SELECT {_MERGED} FROM ranked2 WHERE rn2 = 1
"""

LATE_UPDATE_REPORT_SQL = """
WITH known AS (SELECT DISTINCT order_id FROM delivery_orders WHERE order_id IS NOT NULL)
SELECT CAST(u.extracted_at AS DATE) AS extract_date,
       count(*) AS update_rows,
       count(*) FILTER (WHERE k.order_id IS NOT NULL) AS known_orders,
       count(*) FILTER (WHERE u.order_id IS NOT NULL AND k.order_id IS NULL) AS new_orders,
       count(*) FILTER (WHERE u.order_datetime <= u.extracted_at - INTERVAL 24 HOURS) AS late_rows
FROM order_updates u LEFT JOIN known k ON u.order_id = k.order_id
GROUP BY CAST(u.extracted_at AS DATE)
"""

CORRECTED_RESTAURANT_SUMMARY_SQL = (
    f"WITH clean AS ({MERGE_ORDER_UPDATES_SQL}), {RESTAURANT_SUMMARY_CTE_SQL} SELECT * FROM restaurant_summary"
)
