"""DuckDB statements stating what the silver layer returns."""

from orderhouse.plans.oracle_parts import CLEAN_CTE_SQL

CLEAN_ORDERS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"

CALENDAR_PARTS_SQL = """
SELECT DISTINCT
    order_datetime,
    CAST(order_datetime AS DATE) AS order_date,
    CAST(date_trunc('month', order_datetime) AS DATE) AS order_month,
    CAST(hour(order_datetime) AS SMALLINT) AS order_hour,
    strftime(order_datetime, '%a') AS order_day_of_week,
    rpad(strftime(order_datetime, '%B'), 9, ' ') AS order_month_name
FROM delivery_orders
WHERE order_datetime IS NOT NULL
"""
