"""The published results that plain SQL can state, in DuckDB's dialect.

Each statement reads the landing tables registered as views under their own names
and computes one published query independently of Spark; the tests run both and
compare.  Shared pieces (current state of the logs, current menu, the order fact)
are common table expressions.
"""

from __future__ import annotations


def _latest(table: str, key: str, others: list[str]) -> str:
    order = ", ".join([" _loaded_at DESC"] + [f"{c} ASC NULLS FIRST" for c in others])
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table} "
            f"WHERE {key} IS NOT NULL) WHERE _rn = 1")


HEADER_STATE = _latest("raw_order_header", "order_id",
                       ["truck_id", "customer_id", "location_id", "order_ts", "order_channel",
                        "order_status", "order_currency", "discount_amount"])
LINE_STATE = _latest("raw_order_line", "order_line_id",
                     ["order_id", "menu_item_id", "line_number", "quantity", "unit_price_usd"])
MENU_STATE = _latest("raw_menu_item", "menu_item_id",
                     ["menu_type_id", "item_name", "item_category", "cost_of_goods_usd",
                      "sale_price_usd", "is_healthy_flag"])
LOCATION_STATE = _latest("raw_location", "location_id",
                         ["location_name", "street", "city", "region", "country", "latitude",
                          "longitude"])


def _key(expr: str) -> str:
    return f"md5(coalesce(CAST({expr} AS VARCHAR), '_DBT_NULL_'))"


ORDER_FACT_CTE = f"""
h AS ({HEADER_STATE}),
l AS ({LINE_STATE}),
m AS ({MENU_STATE}),
k AS (SELECT *, upper(trim(order_status)) AS st, upper(trim(order_channel)) AS ch,
             upper(trim(order_currency)) AS cur
      FROM h WHERE upper(trim(order_status)) IS NOT NULL AND upper(trim(order_status)) <> 'CANCELLED'),
r AS (SELECT l.order_id, count(*) AS line_count, sum(l.quantity) AS total_units,
             sum(round(l.quantity * l.unit_price_usd, 2)) AS gross,
             sum(round(l.quantity * coalesce(m.cost_of_goods_usd, 0), 2)) AS cogs,
             max(l._loaded_at) AS lines_last_loaded_at
      FROM l LEFT JOIN m ON l.menu_item_id = m.menu_item_id GROUP BY l.order_id),
fo AS (
  SELECT {_key('k.order_id')} AS order_key, k.order_id, {_key('k.customer_id')} AS customer_key,
         {_key('k.truck_id')} AS truck_key, {_key('k.location_id')} AS location_key,
         CAST(strftime(k.order_ts, '%Y%m%d') AS INTEGER) AS date_key,
         k.customer_id, k.truck_id, k.location_id, k.order_ts, CAST(k.order_ts AS DATE) AS order_date,
         k.ch AS order_channel_code, c.channel_name AS order_channel_name,
         c.channel_group AS order_channel_group, c.is_digital AS is_digital_channel,
         k.st AS order_status, k.cur AS order_currency,
         coalesce(r.line_count, 0) AS line_count, coalesce(r.total_units, 0) AS total_units,
         coalesce(r.gross, 0) AS gross_revenue, coalesce(r.cogs, 0) AS cogs,
         coalesce(r.gross, 0) - coalesce(r.cogs, 0) AS gross_margin,
         coalesce(k.discount_amount, 0) AS discount_amount,
         coalesce(r.gross, 0) - coalesce(k.discount_amount, 0) AS net_revenue,
         k._loaded_at AS order_loaded_at, r.lines_last_loaded_at,
         CASE WHEN r.lines_last_loaded_at IS NULL OR k._loaded_at >= r.lines_last_loaded_at
              THEN k._loaded_at ELSE r.lines_last_loaded_at END AS effective_loaded_at,
         date_diff('day', CAST(k.order_ts AS DATE), CAST(k._loaded_at AS DATE)) AS ingestion_lag_days
  FROM k LEFT JOIN r ON k.order_id = r.order_id
         LEFT JOIN order_channel_map c ON k.ch = c.channel_code)
"""

LATEST_EXTRACTS_CTE = """
cust AS (SELECT * FROM raw_customer WHERE extract_ts = (SELECT max(extract_ts) FROM raw_customer)),
trk AS (SELECT * FROM raw_truck WHERE extract_ts = (SELECT max(extract_ts) FROM raw_truck))
"""

ORDER_LINE_STATE_SQL = LINE_STATE
ORDER_HEADER_STATE_SQL = HEADER_STATE

STG_CUSTOMERS_SQL = f"""
WITH {LATEST_EXTRACTS_CTE}
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       trim(first_name) || ' ' || trim(last_name) AS full_name, lower(trim(email)) AS email,
       trim(phone) AS phone, trim(city) AS city, upper(trim(country)) AS country,
       trim(postal_code) AS postal_code, upper(trim(loyalty_tier)) AS loyalty_tier,
       sign_up_date, marketing_opt_in, _loaded_at AS loaded_at
FROM cust"""

STG_TRUCKS_SQL = f"""
WITH {LATEST_EXTRACTS_CTE}
SELECT truck_id, trim(truck_name) AS truck_name, trim(make) AS make, trim(model) AS model,
       year AS model_year, primary_location_id, trim(franchisee_name) AS franchisee_name,
       menu_type_id, upper(trim(truck_status)) AS truck_status, updated_at, _loaded_at AS loaded_at
FROM trk"""

DIM_LOCATION_SQL = f"""
WITH loc AS ({LOCATION_STATE})
SELECT md5(CAST(location_id AS VARCHAR)) AS location_key, location_id,
       trim(location_name) AS location_name, trim(street) AS street, trim(city) AS city,
       trim(loc.region) AS region, upper(trim(loc.country)) AS country,
       cr.region AS reporting_region, cr.currency_code AS reporting_currency, latitude, longitude
FROM loc LEFT JOIN country_region cr ON upper(trim(loc.country)) = cr.country"""

DIM_MENU_ITEM_SQL = f"""
WITH m AS ({MENU_STATE})
SELECT md5(CAST(menu_item_id AS VARCHAR)) AS menu_item_key, menu_item_id, menu_type_id,
       trim(item_name) AS item_name, trim(item_category) AS item_category,
       is_healthy_flag AS is_healthy, sale_price_usd AS current_sale_price_usd,
       cost_of_goods_usd AS current_cost_of_goods_usd,
       sale_price_usd - cost_of_goods_usd AS current_unit_margin_usd,
       CASE WHEN sale_price_usd <> 0 THEN
         CAST(sign((sale_price_usd - cost_of_goods_usd) * sale_price_usd)
              * ((abs(CAST((sale_price_usd - cost_of_goods_usd) * 100 AS BIGINT)) * 20000
                  + abs(CAST(sale_price_usd * 100 AS BIGINT)))
                 // (2 * abs(CAST(sale_price_usd * 100 AS BIGINT)))) AS DECIMAL(18,0)) / 10000
       END AS current_margin_pct
FROM m"""

FCT_ORDERS_BUILD_SQL = f"WITH {ORDER_FACT_CTE} SELECT * FROM fo"

REVENUE_BY_DATE_SQL = f"""WITH {ORDER_FACT_CTE}
SELECT order_date, count(*) AS orders, sum(gross_revenue) AS gross_revenue,
       sum(net_revenue) AS net_revenue, max(ingestion_lag_days) AS max_ingestion_lag_days
FROM fo GROUP BY order_date"""

# When each kept order happened against when its current header landed.
ORDER_ARRIVAL_SQL = f"""WITH {ORDER_FACT_CTE}
SELECT order_id, order_date AS business_date, CAST(order_loaded_at AS DATE) AS arrived_in_warehouse,
       ingestion_lag_days, gross_revenue, truck_id, customer_id
FROM fo"""

LATE_REVENUE_SQL = f"""WITH {ORDER_FACT_CTE}
SELECT order_date, count(*) AS orders, sum(gross_revenue) AS gross_revenue,
       coalesce(sum(CASE WHEN ingestion_lag_days > 1 THEN gross_revenue END), 0) AS revenue_arriving_late,
       count(*) FILTER (WHERE ingestion_lag_days > 1) AS orders_arriving_late
FROM fo GROUP BY order_date"""

INGESTION_LAG_DISTRIBUTION_SQL = f"""WITH {ORDER_FACT_CTE}
SELECT ingestion_lag_days, count(*) AS order_count, sum(gross_revenue) AS revenue,
       min(order_date) AS earliest_business_date, max(order_date) AS latest_business_date
FROM fo GROUP BY ingestion_lag_days"""

LOAD_PROFILE_SQL = f"""WITH h AS ({HEADER_STATE})
SELECT CAST(order_ts AS DATE) AS business_date, count(*) AS orders,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       count(DISTINCT CAST(_loaded_at AS DATE)) AS load_dates
FROM h GROUP BY 1"""

CHECK_LINE_GRAIN_SQL = f"""WITH l AS ({LINE_STATE})
SELECT order_id, line_number, count(*) AS duplicate_row_count
FROM l GROUP BY order_id, line_number HAVING count(*) > 1"""

CHECK_NO_ORPHANS_SQL = f"""WITH h AS ({HEADER_STATE}), l AS ({LINE_STATE})
SELECT 'order line with no header' AS failure_type, l.order_line_id AS failing_id,
       l.order_id AS related_order_id
FROM l WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.order_id = l.order_id)
UNION ALL
SELECT 'completed order with no lines', h.order_id, h.order_id
FROM h WHERE upper(trim(order_status)) = 'COMPLETED'
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = h.order_id)"""

CHECK_NOT_NEGATIVE_SQL = f"""WITH h AS ({HEADER_STATE}), l AS ({LINE_STATE}), m AS ({MENU_STATE})
SELECT 'order_line' AS table_name, 'quantity' AS column_name,
       CAST(quantity AS DECIMAL(38,2)) AS failing_value, count(*) AS occurrences
FROM l WHERE quantity < 0 GROUP BY quantity
UNION ALL SELECT 'order_line', 'unit_price_usd', unit_price_usd, count(*) FROM l
  WHERE unit_price_usd < 0 GROUP BY unit_price_usd
UNION ALL SELECT 'order_header', 'discount_amount', discount_amount, count(*) FROM h
  WHERE discount_amount < 0 GROUP BY discount_amount
UNION ALL SELECT 'menu_item', 'sale_price_usd', sale_price_usd, count(*) FROM m
  WHERE sale_price_usd < 0 GROUP BY sale_price_usd
UNION ALL SELECT 'menu_item', 'cost_of_goods_usd', cost_of_goods_usd, count(*) FROM m
  WHERE cost_of_goods_usd < 0 GROUP BY cost_of_goods_usd"""

CHECK_UNIQUE_SOURCE_KEYS_SQL = f"""WITH {LATEST_EXTRACTS_CTE}
SELECT 'customer' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM cust
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'truck', truck_id, count(*) FROM trk
  WHERE truck_id IS NOT NULL GROUP BY truck_id HAVING count(*) > 1
UNION ALL SELECT 'location', location_id, count(*) FROM raw_location
  WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL SELECT 'menu_item', menu_item_id, count(*) FROM raw_menu_item
  WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {LATEST_EXTRACTS_CTE}, h AS ({HEADER_STATE})
SELECT 'order_header' AS table_name, 'order_status' AS column_name, order_status AS value,
       count(*) AS occurrences
FROM h WHERE order_status IS NOT NULL AND order_status NOT IN ('COMPLETED', 'CANCELLED')
GROUP BY order_status
UNION ALL SELECT 'stg_customers', 'loyalty_tier', upper(trim(loyalty_tier)), count(*) FROM cust
  WHERE loyalty_tier IS NOT NULL
    AND upper(trim(loyalty_tier)) NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
  GROUP BY upper(trim(loyalty_tier))
UNION ALL SELECT 'stg_trucks', 'truck_status', upper(trim(truck_status)), count(*) FROM trk
  WHERE truck_status IS NOT NULL
    AND upper(trim(truck_status)) NOT IN ('ACTIVE', 'MAINTENANCE', 'RETIRED')
  GROUP BY upper(trim(truck_status))"""

CHECK_RELATIONSHIPS_SQL = f"""WITH {LATEST_EXTRACTS_CTE}, h AS ({HEADER_STATE}), l AS ({LINE_STATE})
SELECT 'line_order' AS relationship, 'error' AS severity, order_id AS missing_id,
       count(*) AS child_rows
FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM h) GROUP BY order_id
UNION ALL SELECT 'line_menu_item', 'error', menu_item_id, count(*) FROM l
  WHERE menu_item_id IS NOT NULL
    AND menu_item_id NOT IN (SELECT menu_item_id FROM raw_menu_item WHERE menu_item_id IS NOT NULL)
  GROUP BY menu_item_id
UNION ALL SELECT 'order_customer', 'warn', customer_id, count(*) FROM h
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM cust WHERE customer_id IS NOT NULL)
  GROUP BY customer_id"""

CHECK_NOT_NULL_COLUMNS_SQL = f"""WITH {LATEST_EXTRACTS_CTE}, l AS ({LINE_STATE})
SELECT 'truck' AS table_name, 'updated_at' AS column_name, truck_id AS row_id
FROM trk WHERE updated_at IS NULL
UNION ALL SELECT 'order_line', 'order_id', order_line_id FROM l WHERE order_id IS NULL"""

CHECK_ORDER_COUNT_RECONCILES_SQL = f"""WITH {ORDER_FACT_CTE},
src AS (SELECT count(*) FILTER (WHERE order_status = 'COMPLETED') AS source_orders FROM h),
mart AS (SELECT count(*) AS mart_orders FROM fo)
SELECT mart_orders, source_orders, mart_orders - source_orders AS difference
FROM mart, src WHERE mart_orders <> source_orders"""

CHECK_NEGATIVE_MARGIN_ITEMS_SQL = f"""WITH m AS ({MENU_STATE})
SELECT menu_item_id, sale_price_usd AS current_sale_price_usd,
       cost_of_goods_usd AS current_cost_of_goods_usd,
       sale_price_usd - cost_of_goods_usd AS current_unit_margin_usd
FROM m WHERE coalesce(sale_price_usd - cost_of_goods_usd >= 0, false) = false"""

_FRESH = [("customer", "raw_customer", 36, 72), ("truck", "raw_truck", 36, 72),
          ("location", "raw_location", 36, 72), ("menu_item", "raw_menu_item", 36, 72),
          ("order_header", "raw_order_header", 30, 48), ("order_line", "raw_order_line", 36, 72)]

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source_table, newest AS newest_loaded_at,
       epoch_us(TIMESTAMP '2026-05-05 08:00:00' - newest) / 3600e6 AS age_hours,
       CASE WHEN newest IS NULL OR epoch_us(TIMESTAMP '2026-05-05 08:00:00' - newest) / 3600e6 > {err}
            THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-05-05 08:00:00' - newest) / 3600e6 > {warn} THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(_loaded_at) AS newest FROM {table} WHERE _loaded_at <= TIMESTAMP '2026-05-05 08:00:00')"""
    for name, table, warn, err in _FRESH)

SOURCE_SUMMARY_SQL = f"""WITH {LATEST_EXTRACTS_CTE}, h AS ({HEADER_STATE}), l AS ({LINE_STATE})
SELECT 'customers' AS metric, CAST((SELECT count(*) FROM cust) AS VARCHAR) AS value
UNION ALL SELECT 'trucks', CAST((SELECT count(*) FROM trk) AS VARCHAR)
UNION ALL SELECT 'orders', CAST((SELECT count(*) FROM h) AS VARCHAR)
UNION ALL SELECT 'order_lines', CAST((SELECT count(*) FROM l) AS VARCHAR)
UNION ALL SELECT 'customer_present',
  CASE WHEN EXISTS (SELECT 1 FROM cust WHERE customer_id = (SELECT min(customer_id) FROM raw_customer))
       THEN 'yes' ELSE 'no' END"""

LOAD_LOOKUP_TABLES_SQL = """
SELECT 'country_region' AS table_name, count(*) AS row_count,
       (count(*) FILTER (WHERE country IS NULL OR region IS NULL OR currency_code IS NULL) = 0
        AND count(DISTINCT country) = count(country)) AS is_valid
FROM country_region
UNION ALL
SELECT 'loyalty_tier_benefit', count(*),
       (count(*) FILTER (WHERE loyalty_tier IS NULL OR tier_rank IS NULL OR discount_pct IS NULL
                         OR free_delivery IS NULL) = 0
        AND count(DISTINCT loyalty_tier) = count(loyalty_tier)
        AND count(DISTINCT tier_rank) = count(tier_rank)
        AND count(*) FILTER (WHERE loyalty_tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')) = 0)
FROM loyalty_tier_benefit
UNION ALL
SELECT 'order_channel_map', count(*),
       (count(*) FILTER (WHERE channel_code IS NULL OR channel_name IS NULL OR is_digital IS NULL
                         OR channel_group IS NULL) = 0
        AND count(DISTINCT channel_code) = count(channel_code)
        AND count(*) FILTER (WHERE channel_group NOT IN ('In Person', 'Remote')) = 0)
FROM order_channel_map"""


def statements() -> dict[str, str]:
    """Published query name -> DuckDB statement."""
    return {
        "order_line_state_as_of": ORDER_LINE_STATE_SQL,
        "order_header_state_as_of": ORDER_HEADER_STATE_SQL,
        "stg_customers": STG_CUSTOMERS_SQL,
        "stg_trucks": STG_TRUCKS_SQL,
        "dim_location": DIM_LOCATION_SQL,
        "dim_menu_item": DIM_MENU_ITEM_SQL,
        "fct_orders_build": FCT_ORDERS_BUILD_SQL,
        "revenue_by_date": REVENUE_BY_DATE_SQL,
        "order_arrival": ORDER_ARRIVAL_SQL,
        "late_revenue": LATE_REVENUE_SQL,
        "ingestion_lag_distribution": INGESTION_LAG_DISTRIBUTION_SQL,
        "load_profile": LOAD_PROFILE_SQL,
        "check_line_grain": CHECK_LINE_GRAIN_SQL,
        "check_no_orphans": CHECK_NO_ORPHANS_SQL,
        "check_not_negative": CHECK_NOT_NEGATIVE_SQL,
        "check_unique_source_keys": CHECK_UNIQUE_SOURCE_KEYS_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_relationships": CHECK_RELATIONSHIPS_SQL,
        "check_not_null_columns": CHECK_NOT_NULL_COLUMNS_SQL,
        "check_order_count_reconciles": CHECK_ORDER_COUNT_RECONCILES_SQL,
        "check_negative_margin_items": CHECK_NEGATIVE_MARGIN_ITEMS_SQL,
        "source_freshness": SOURCE_FRESHNESS_SQL,
        "source_summary": SOURCE_SUMMARY_SQL,
        "load_lookup_tables": LOAD_LOOKUP_TABLES_SQL,
    }
