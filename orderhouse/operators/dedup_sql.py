"""DuckDB statements stating what deduplication returns."""

from orderhouse.plans.oracle_parts import CLEAN_CTE_SQL, VALID_FILTER_SQL

KEEP_LATEST_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM winners"

DEDUP_RANK_SQL = f"""
SELECT order_id, order_datetime,
       CAST(greatest(coalesce(order_total, 0), 0) AS DECIMAL(18,4)) AS order_total,
       CAST(row_number() OVER (
           PARTITION BY order_id
           ORDER BY order_datetime DESC, greatest(coalesce(order_total, 0), 0) DESC
       ) AS INTEGER) AS rn
FROM delivery_orders
WHERE {VALID_FILTER_SQL}
"""
