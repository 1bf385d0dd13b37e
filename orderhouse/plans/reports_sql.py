"""DuckDB statements stating what the business reports return."""

from orderhouse.plans.oracle_parts import (
    CLEAN_CTE_SQL,
    CUSTOMER_SUMMARY_CTE_SQL,
    DIM_CUSTOMER_CTE_SQL,
    DIM_RESTAURANT_CTE_SQL,
    DIM_RIDER_CTE_SQL,
    FACT_CTE_SQL,
    RESTAURANT_SUMMARY_CTE_SQL,
    RIDER_SUMMARY_CTE_SQL,
    mean_sql,
    pct_sql,
)

DAILY_CITY_KPIS_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT order_date, city, count(*) AS orders,
       count(*) FILTER (WHERE is_delivered) AS delivered,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_failed) AS failed,
       CAST(sum(grand_total) AS DECIMAL(28,2)) AS gross_total,
       {mean_sql('sum(customer_rating)', 'count(customer_rating)', 1, 'DECIMAL(3,2)')} AS avg_rating
FROM fact GROUP BY order_date, city
"""

MONTHLY_CUISINE_REVENUE_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT order_month, cuisine_type, count(*) AS orders,
       CAST(sum(grand_total) AS DECIMAL(28,2)) AS gross_total,
       CAST(coalesce(sum(grand_total) FILTER (WHERE is_delivered), 0) AS DECIMAL(28,2)) AS delivered_total,
       {mean_sql('sum(grand_total)', 'count(grand_total)', 2, 'DECIMAL(18,2)')} AS avg_order_value
FROM fact GROUP BY order_month, cuisine_type
"""

PEAK_HOUR_HEATMAP_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (
    SELECT order_day_of_week, order_hour, count(*) AS orders,
           sum(grand_total) AS s, count(grand_total) AS n
    FROM fact GROUP BY order_day_of_week, order_hour
)
SELECT order_day_of_week, order_hour, orders,
       {pct_sql('orders', '(SELECT count(*) FROM fact)')} AS share_pct,
       {mean_sql('s', 'n', 2, 'DECIMAL(18,2)')} AS avg_grand_total
FROM g
"""

TIME_SEGMENT_MIX_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT city, time_of_day_segment, count(*) AS orders FROM fact GROUP BY ALL),
t AS (SELECT city, count(*) AS whole FROM fact GROUP BY city)
SELECT g.city, time_of_day_segment, orders, {pct_sql('orders', 'whole')} AS share_pct
FROM g JOIN t ON g.city = t.city
"""

PAYMENT_MIX_BY_CITY_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT city, payment_method, count(*) AS orders, sum(grand_total) AS gross
      FROM fact GROUP BY ALL),
t AS (SELECT city, count(*) AS whole FROM fact GROUP BY city)
SELECT g.city, payment_method, orders, {pct_sql('orders', 'whole')} AS share_pct,
       CAST(gross AS DECIMAL(28,2)) AS gross_total
FROM g JOIN t ON g.city = t.city
"""

WEEKEND_VS_WEEKDAY_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT cuisine_type, is_weekend, count(*) AS orders,
       {mean_sql('sum(grand_total)', 'count(grand_total)', 2, 'DECIMAL(18,2)')} AS avg_order_value,
       {pct_sql('count(*) FILTER (WHERE is_delivered)', 'count(*)')} AS delivered_pct
FROM fact GROUP BY cuisine_type, is_weekend
"""

SEGMENT_SUMMARY_SQL = f"""
WITH {CLEAN_CTE_SQL}, {CUSTOMER_SUMMARY_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL}
SELECT customer_segment, count(*) AS customers,
       CAST(sum(lifetime_value) AS DECIMAL(38,4)) AS total_lifetime_value,
       {mean_sql('sum(lifetime_value)', 'count(lifetime_value)', 4, 'DECIMAL(18,2)')} AS avg_lifetime_value,
       CAST(sum(total_orders) AS BIGINT) AS orders
FROM dim_customer GROUP BY customer_segment
"""

RIDER_TIER_SUMMARY_SQL = f"""
WITH {CLEAN_CTE_SQL}, {RIDER_SUMMARY_CTE_SQL}, {DIM_RIDER_CTE_SQL}
SELECT rider_tier, count(*) AS riders, CAST(sum(total_deliveries) AS BIGINT) AS deliveries,
       CAST(sum(total_delivery_fees_earned) AS DECIMAL(38,2)) AS fees,
       {mean_sql('sum(success_rate_pct)', 'count(success_rate_pct)', 2, 'DECIMAL(5,2)')} AS avg_success_rate
FROM dim_rider GROUP BY rider_tier
"""

RESTAURANT_TIER_SUMMARY_SQL = f"""
WITH {CLEAN_CTE_SQL}, {RESTAURANT_SUMMARY_CTE_SQL}, {DIM_RESTAURANT_CTE_SQL}
SELECT restaurant_tier, count(*) AS restaurants, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue,
       {mean_sql('sum(avg_rating_received)', 'count(avg_rating_received)', 2, 'DECIMAL(3,2)')} AS avg_rating
FROM dim_restaurant GROUP BY restaurant_tier
"""

TOP_RESTAURANTS_PER_CITY_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT city, restaurant_id, CAST(sum(grand_total) AS DECIMAL(28,2)) AS revenue,
             count(*) AS orders
      FROM fact WHERE restaurant_id IS NOT NULL GROUP BY city, restaurant_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
      FROM g)
SELECT * FROM r WHERE revenue_rank <= 10
"""

TOP_RIDERS_PER_CITY_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT city, rider_id, count(*) FILTER (WHERE is_delivered) AS delivered, count(*) AS orders
      FROM fact WHERE rider_id IS NOT NULL GROUP BY city, rider_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY delivered DESC) AS INTEGER) AS delivered_rank
      FROM g WHERE delivered >= 1)
SELECT * FROM r WHERE delivered_rank <= 5
"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH {FACT_CTE_SQL},
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS signup_month
    FROM delivery_customers
    WHERE signup_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
),
sizes AS (SELECT signup_month, count(*) AS cohort_size FROM cohorts GROUP BY signup_month),
active AS (
    SELECT c.signup_month, f.order_month, count(DISTINCT f.customer_id) AS active_customers
    FROM fact f JOIN cohorts c ON f.customer_id = c.customer_id
    GROUP BY c.signup_month, f.order_month
)
SELECT a.signup_month, a.order_month, s.cohort_size, a.active_customers,
       CAST((year(a.order_month) - year(a.signup_month)) * 12
            + month(a.order_month) - month(a.signup_month) AS INTEGER) AS months_since_signup
FROM active a JOIN sizes s ON a.signup_month = s.signup_month
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH {FACT_CTE_SQL},
ev AS (
    SELECT customer_id, epoch_us(order_datetime) AS t,
           epoch_us(order_datetime) - lag(epoch_us(order_datetime))
               OVER (PARTITION BY customer_id ORDER BY order_datetime) AS gap
    FROM fact WHERE customer_id IS NOT NULL
),
g AS (SELECT customer_id, count(*) AS orders, max(t) - min(t) AS span, max(gap) AS max_gap
      FROM ev GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, orders,
       CAST(CAST((2 * CAST(span AS HUGEINT) * 100 + (orders - 1) * 86400000000)
                 // (2 * (orders - 1) * 86400000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS avg_gap_days,
       CAST(CAST((2 * CAST(max_gap AS HUGEINT) * 100 + 86400000000)
                 // (2 * 86400000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS max_gap_days
FROM g
"""

RESTAURANT_RUNNING_REVENUE_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT restaurant_id, order_month, sum(grand_total) AS rev, count(*) AS monthly_orders
      FROM fact WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, order_month)
SELECT restaurant_id, order_month, CAST(rev AS DECIMAL(28,2)) AS monthly_revenue,
       CAST(sum(rev) OVER (PARTITION BY restaurant_id ORDER BY order_month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
           AS cumulative_revenue,
       monthly_orders
FROM g
"""

HIGH_VALUE_SHARE_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT city, order_month, count(*) AS orders,
       count(*) FILTER (WHERE is_high_value_order) AS high_value_orders,
       {pct_sql('count(*) FILTER (WHERE is_high_value_order)', 'count(*)')} AS high_value_pct
FROM fact GROUP BY city, order_month
"""

REVENUE_ROLLUP_SQL = f"""
WITH {FACT_CTE_SQL}
SELECT 'city_cuisine' AS level, city, cuisine_type, count(*) AS orders,
       CAST(sum(grand_total) AS DECIMAL(28,2)) AS gross_total
FROM fact GROUP BY city, cuisine_type
UNION ALL
SELECT 'city', city, NULL, count(*), CAST(sum(grand_total) AS DECIMAL(28,2)) FROM fact GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(grand_total) AS DECIMAL(28,2)) FROM fact
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT cuisine_type, customer_rating, count(*) AS ratings
      FROM fact WHERE customer_rating IS NOT NULL GROUP BY ALL),
t AS (SELECT cuisine_type, sum(ratings) AS whole FROM g GROUP BY cuisine_type)
SELECT g.cuisine_type, customer_rating, ratings, {pct_sql('ratings', 'whole')} AS share_pct
FROM g JOIN t ON g.cuisine_type IS NOT DISTINCT FROM t.cuisine_type
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {FACT_CTE_SQL},
base AS (
    SELECT customer_id,
           CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
           count(*) AS frequency,
           CAST(sum(grand_total) AS DECIMAL(28,2)) AS monetary
    FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (SELECT count(*) FROM base b2 WHERE b2.recency_days > b.recency_days)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (SELECT count(*) FROM base b2 WHERE b2.frequency < b.frequency)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (SELECT count(*) FROM base b2 WHERE b2.monetary < b.monetary)) // n AS INTEGER) AS m_score
FROM base b, n
"""

RIDER_DAILY_LOAD_SQL = f"""
WITH {FACT_CTE_SQL},
d AS (SELECT rider_id, order_date, count(*) AS cnt FROM fact WHERE rider_id IS NOT NULL GROUP BY ALL),
g AS (SELECT rider_id, count(*) AS active_days, sum(cnt) AS total_orders, max(cnt) AS max_daily_orders,
             arg_min(order_date, (-cnt, order_date)) AS busiest_date
      FROM d GROUP BY rider_id)
SELECT rider_id, active_days, CAST(total_orders AS BIGINT) AS total_orders, max_daily_orders, busiest_date,
       {mean_sql('total_orders', 'active_days', 0, 'DECIMAL(12,2)')} AS avg_daily_orders
FROM g
"""

CANCELLATION_HOTSPOTS_SQL = f"""
WITH {FACT_CTE_SQL},
g AS (SELECT restaurant_id, count(*) AS orders,
             count(*) FILTER (WHERE is_cancelled) AS cancelled,
             count(*) FILTER (WHERE is_failed) AS failed
      FROM fact WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) >= 20)
SELECT restaurant_id, orders, cancelled, failed,
       {pct_sql('cancelled', 'orders')} AS cancel_rate_pct,
       {pct_sql('failed', 'orders')} AS fail_rate_pct
FROM g
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH {CLEAN_CTE_SQL}, {CUSTOMER_SUMMARY_CTE_SQL}, {DIM_CUSTOMER_CTE_SQL}
SELECT customer_id, customer_name, total_orders, lifetime_value, last_order_date,
       CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_since_last
FROM dim_customer
WHERE total_orders >= 3 AND DATE '2025-01-01' - last_order_date > 90
"""

RIDER_BASE_CITY_SHARE_SQL = f"""
WITH {FACT_CTE_SQL},
base AS (SELECT rider_id, min(city) AS base_city FROM delivery_riders
         WHERE rider_id IS NOT NULL GROUP BY rider_id),
g AS (
    SELECT f.rider_id, b.base_city, count(*) AS orders,
           count(*) FILTER (WHERE upper(trim(f.city, ' ')) = upper(trim(b.base_city, ' '))) AS base_city_orders
    FROM fact f JOIN base b ON f.rider_id = b.rider_id
    GROUP BY f.rider_id, b.base_city
)
SELECT rider_id, base_city, orders, base_city_orders,
       {pct_sql('base_city_orders', 'orders')} AS base_city_pct
FROM g
"""
