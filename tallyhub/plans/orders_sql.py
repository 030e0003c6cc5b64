"""DuckDB queries for the order cubes and their chart."""

_LINES = """(
SELECT r_name AS site, coalesce(o_orderstatus, 'source__none') AS order_status,
    coalesce(o_orderpriority, 'source__none') AS order_priority,
    coalesce(strftime(o_orderdate, '%Y-%m-01'), 'source__none') AS order_month
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
WHERE r_name IS NOT NULL)"""

BUILD_SITE_CUBES = f"""
SELECT site, order_status, order_priority, order_month, count(*) AS cnt
FROM {_LINES} GROUP BY site, CUBE (order_status, order_priority, order_month)
"""

ORDERS_TO_CHART = f"""
SELECT order_status, order_month, count(*) AS cnt,
    (sum(count(*)) OVER (PARTITION BY order_month))::BIGINT AS label_total
FROM {_LINES} WHERE order_priority = '1-URGENT' GROUP BY order_status, order_month
"""
