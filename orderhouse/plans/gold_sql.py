"""DuckDB statements stating what the gold layer and the entity summaries
return."""

from orderhouse.plans.oracle_parts import (
    CLEAN_CTE_SQL,
    CUSTOMER_SUMMARY_CTE_SQL,
    DIM_CUSTOMER_CTE_SQL,
    DIM_RESTAURANT_CTE_SQL,
    DIM_RIDER_CTE_SQL,
    FACT_CTE_SQL,
    RESTAURANT_SUMMARY_CTE_SQL,
    RIDER_SUMMARY_CTE_SQL,
)

FCT_DELIVERY_SQL = f"WITH {FACT_CTE_SQL} SELECT * FROM fact"

CUSTOMER_SUMMARY_SQL = f"WITH {CLEAN_CTE_SQL}, {CUSTOMER_SUMMARY_CTE_SQL} SELECT * FROM customer_summary"

RIDER_SUMMARY_SQL = f"WITH {CLEAN_CTE_SQL}, {RIDER_SUMMARY_CTE_SQL} SELECT * FROM rider_summary"

RESTAURANT_SUMMARY_SQL = (
    f"WITH {CLEAN_CTE_SQL}, {RESTAURANT_SUMMARY_CTE_SQL} SELECT * FROM restaurant_summary"
)

DIM_CUSTOMER_SQL = (
    f"WITH {CLEAN_CTE_SQL}, {CUSTOMER_SUMMARY_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL} "
    "SELECT * FROM dim_customer"
)

DIM_RIDER_SQL = (
    f"WITH {CLEAN_CTE_SQL}, {RIDER_SUMMARY_CTE_SQL}, {DIM_RIDER_CTE_SQL} SELECT * FROM dim_rider"
)

DIM_RESTAURANT_SQL = (
    f"WITH {CLEAN_CTE_SQL}, {RESTAURANT_SUMMARY_CTE_SQL}, {DIM_RESTAURANT_CTE_SQL} "
    "SELECT * FROM dim_restaurant"
)

STATUS_FLAGS_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT delivery_status, is_delivered, is_cancelled, is_failed, count(*) AS orders
FROM fact GROUP BY ALL
"""

TIME_SEGMENTS_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT order_hour, time_of_day_segment, count(*) AS orders
FROM fact GROUP BY ALL
"""
