"""Shared pieces of the DuckDB statements that state what the jobs return.

These statements are an independent second implementation of the warehouse
rules in plain SQL over the source tables (``delivery_orders`` and the three
master tables, registered under those names).  The tests run them in DuckDB
and compare their rows with the Spark jobs' rows.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

CITY_LIST_SQL = (
    "'DAVAO', 'CEBU', 'MANILA', 'QUEZON CITY', 'ILOILO', 'CAGAYAN DE ORO', 'ZAMBOANGA', 'BACOLOD'"
)

RAW_COLUMNS_SQL = (
    "order_id, order_datetime, customer_id, rider_id, restaurant_id, city, cuisine_type, "
    "item_count, order_total, delivery_fee, payment_method, delivery_status, customer_rating"
)

# Remaining raw columns used to break ties after time and clamped total, in the
# same order as the Spark jobs; a missing value sorts below any value.
TIEBREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS_SQL.split(", "))

VALID_FILTER_SQL = (
    "customer_id IS NOT NULL AND rider_id IS NOT NULL AND restaurant_id IS NOT NULL "
    f"AND order_datetime IS NOT NULL AND order_datetime <= {AS_OF_SQL}"
)


def mean_sql(sum_expr: str, count_expr: str, in_scale: int, out_type: str) -> str:
    """Exact mean of a non-negative sum with ``in_scale`` decimals, rounded half
    up to 2 places, in integer arithmetic."""
    f = 10**in_scale
    return (
        f"CASE WHEN ({count_expr}) > 0 THEN CAST(CAST((200 * CAST(({sum_expr}) * {f} AS HUGEINT) "
        f"+ {f} * ({count_expr})) // (2 * {f} * ({count_expr})) AS DECIMAL(38,0)) * 0.01 "
        f"AS {out_type}) END"
    )


def pct_sql(part_expr: str, whole_expr: str, out_type: str = "DECIMAL(5,2)") -> str:
    return mean_sql(f"({part_expr}) * 100", whole_expr, 0, out_type)


CLEAN_CTE_SQL = f"""
valid AS (
    SELECT * FROM delivery_orders WHERE {VALID_FILTER_SQL}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_datetime DESC, greatest(coalesce(order_total, 0), 0) DESC, {TIEBREAK_SQL}
    ) AS rn
    FROM valid
),
winners AS (
    SELECT {RAW_COLUMNS_SQL} FROM ranked WHERE rn = 1
),
clean AS (
    SELECT
        order_id,
        order_datetime,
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
                  AS DECIMAL(2,1)) END AS customer_rating
    FROM winners
)"""

FACT_CTE_SQL = (
    CLEAN_CTE_SQL
    + """,
fact AS (
    SELECT
        order_id, customer_id, rider_id, restaurant_id, order_datetime, order_date,
        order_month, order_hour, order_day_of_week, city, cuisine_type, payment_method,
        delivery_status, item_count,
        CAST(round(order_total, 2) AS DECIMAL(18,2)) AS order_total,
        CAST(round(delivery_fee, 2) AS DECIMAL(18,2)) AS delivery_fee,
        CAST(round(grand_total, 2) AS DECIMAL(18,2)) AS grand_total,
        customer_rating,
        delivery_status = 'Delivered' AS is_delivered,
        delivery_status = 'Cancelled' AS is_cancelled,
        delivery_status = 'Failed Delivery' AS is_failed,
        customer_rating IS NOT NULL AS is_rated,
        CASE WHEN order_hour BETWEEN 11 AND 13 THEN 'Lunch Rush'
             WHEN order_hour BETWEEN 17 AND 20 THEN 'Dinner Rush'
             ELSE 'Off-Peak' END AS time_of_day_segment,
        CASE WHEN order_day_of_week IN ('Sat', 'Sun') THEN TRUE ELSE FALSE END AS is_weekend,
        order_total > 500 AS is_high_value_order
    FROM clean
)"""
)


CUSTOMER_SUMMARY_CTE_SQL = f"""
customer_summary AS (
    SELECT
        customer_id,
        count(*) AS total_orders,
        CAST(sum(grand_total) AS DECIMAL(29,4)) AS lifetime_value,
        {mean_sql('sum(grand_total)', 'count(grand_total)', 4, 'DECIMAL(18,2)')} AS avg_order_value,
        {mean_sql('sum(customer_rating)', 'count(customer_rating)', 1, 'DECIMAL(3,2)')} AS avg_rating_given,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        count(*) FILTER (WHERE delivery_status = 'Delivered') AS delivered_orders,
        count(*) FILTER (WHERE delivery_status = 'Cancelled') AS cancelled_orders,
        mode() WITHIN GROUP (ORDER BY payment_method) AS preferred_payment,
        mode() WITHIN GROUP (ORDER BY city) AS most_ordered_from_city
    FROM clean
    GROUP BY customer_id
)"""

RIDER_SUMMARY_CTE_SQL = f"""
rider_summary AS (
    SELECT
        rider_id,
        count(*) AS total_deliveries,
        count(*) FILTER (WHERE delivery_status = 'Delivered') AS successful_deliveries,
        count(*) FILTER (WHERE delivery_status = 'Failed Delivery') AS failed_deliveries,
        count(*) FILTER (WHERE delivery_status = 'Cancelled') AS cancelled_deliveries,
        {pct_sql("count(*) FILTER (WHERE delivery_status = 'Delivered')", 'count(*)')} AS success_rate_pct,
        {mean_sql('sum(customer_rating)', 'count(customer_rating)', 1, 'DECIMAL(3,2)')} AS avg_customer_rating,
        CAST(round(sum(delivery_fee), 2) AS DECIMAL(28,2)) AS total_delivery_fees_earned,
        count(DISTINCT customer_id) AS unique_customers_served,
        mode() WITHIN GROUP (ORDER BY city) AS most_active_city,
        min(order_date) AS first_delivery_date,
        max(order_date) AS last_delivery_date
    FROM clean
    WHERE rider_id IS NOT NULL
    GROUP BY rider_id
)"""

RESTAURANT_SUMMARY_CTE_SQL = f"""
restaurant_summary AS (
    SELECT
        restaurant_id,
        count(*) AS total_orders,
        count(*) FILTER (WHERE delivery_status = 'Delivered') AS successful_orders,
        CAST(round(sum(grand_total), 2) AS DECIMAL(28,2)) AS total_revenue,
        {mean_sql('sum(grand_total)', 'count(grand_total)', 4, 'DECIMAL(18,2)')} AS avg_order_value,
        {mean_sql('sum(customer_rating)', 'count(customer_rating)', 1, 'DECIMAL(3,2)')} AS avg_rating_received,
        count(DISTINCT customer_id) AS unique_customers,
        mode() WITHIN GROUP (ORDER BY city) AS most_common_delivery_city,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM clean
    GROUP BY restaurant_id
)"""

DIM_CUSTOMER_CTE_SQL = f"""
dim_customer AS (
    SELECT
        c.customer_id, c.customer_name, c.city AS home_city, c.phone,
        CAST(c.signup_date AS DATE) AS signup_date,
        coalesce(s.total_orders, 0) AS total_orders,
        CAST(coalesce(s.lifetime_value, 0) AS DECIMAL(29,4)) AS lifetime_value,
        CAST(coalesce(s.avg_order_value, 0) AS DECIMAL(18,2)) AS avg_order_value,
        s.avg_rating_given, s.first_order_date, s.last_order_date,
        coalesce(s.delivered_orders, 0) AS delivered_orders,
        coalesce(s.cancelled_orders, 0) AS cancelled_orders,
        s.preferred_payment, s.most_ordered_from_city,
        CASE WHEN coalesce(s.lifetime_value, 0) >= 10000 THEN 'VIP'
             WHEN coalesce(s.lifetime_value, 0) >= 3000 THEN 'Regular'
             WHEN coalesce(s.total_orders, 0) >= 1 THEN 'New'
             ELSE 'Inactive' END AS customer_segment
    FROM delivery_customers c LEFT JOIN customer_summary s ON c.customer_id = s.customer_id
)"""

DIM_RIDER_CTE_SQL = """
dim_rider AS (
    SELECT
        r.rider_id, r.rider_name, r.city AS base_city, r.vehicle,
        coalesce(s.total_deliveries, 0) AS total_deliveries,
        coalesce(s.successful_deliveries, 0) AS successful_deliveries,
        coalesce(s.failed_deliveries, 0) AS failed_deliveries,
        coalesce(s.cancelled_deliveries, 0) AS cancelled_deliveries,
        CAST(coalesce(s.success_rate_pct, 0) AS DECIMAL(5,2)) AS success_rate_pct,
        s.avg_customer_rating,
        CAST(coalesce(s.total_delivery_fees_earned, 0) AS DECIMAL(28,2)) AS total_delivery_fees_earned,
        coalesce(s.unique_customers_served, 0) AS unique_customers_served,
        s.most_active_city, s.first_delivery_date, s.last_delivery_date,
        CASE WHEN coalesce(s.total_deliveries, 0) >= 50 AND coalesce(s.avg_customer_rating, 0) >= 4.5 THEN 'Elite'
             WHEN coalesce(s.total_deliveries, 0) >= 20 AND coalesce(s.avg_customer_rating, 0) >= 3.5 THEN 'Experienced'
             WHEN coalesce(s.total_deliveries, 0) >= 1 THEN 'Active'
             ELSE 'Inactive' END AS rider_tier
    FROM delivery_riders r LEFT JOIN rider_summary s ON r.rider_id = s.rider_id
)"""

DIM_RESTAURANT_CTE_SQL = """
dim_restaurant AS (
    SELECT
        r.restaurant_id, r.restaurant_name, r.cuisine_type, r.city AS base_city,
        coalesce(s.total_orders, 0) AS total_orders,
        coalesce(s.successful_orders, 0) AS successful_orders,
        CAST(coalesce(s.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
        CAST(coalesce(s.avg_order_value, 0) AS DECIMAL(18,2)) AS avg_order_value,
        s.avg_rating_received,
        coalesce(s.unique_customers, 0) AS unique_customers,
        s.most_common_delivery_city, s.first_order_date, s.last_order_date,
        CASE WHEN coalesce(s.total_orders, 0) >= 30 AND coalesce(s.avg_rating_received, 0) >= 4.5 THEN 'Top Rated'
             WHEN coalesce(s.total_orders, 0) >= 15 THEN 'Popular'
             WHEN coalesce(s.total_orders, 0) >= 1 THEN 'Active'
             ELSE 'New / Inactive' END AS restaurant_tier
    FROM delivery_restaurants r LEFT JOIN restaurant_summary s ON r.restaurant_id = s.restaurant_id
)"""
