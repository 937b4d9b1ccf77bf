"""Reference SQL (DuckDB dialect) for the load and the queries, used as tests.

These statements restate, independently of the DataFrame code, what each query
returns. They run over the raw exports registered as views under their export
names (``raw_customers``, ..., ``statement_log``). ``CORE_TABLES`` is a chain of
common table expressions ending in the seven core tables (``c_core``, ``p_core``,
``o_core``, ``i_core``, ``pay_core``, ``h_core``, ``a_core``); each query appends
its own ``SELECT``.

DuckDB reads some texts differently from the load (it rounds ``'1.5'`` to an
integer, accepts ``'2024'`` alone as nothing), so every cast is gated by the same
accepted text forms the load declares.
"""

from __future__ import annotations

# Accepted timestamp text: date, space or T, time, optional fraction and zone.
_TS_RE = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
_INT_RE = r"^\s*[+-]?[0-9]+\s*$"

_TRUE = "'t','tr','tru','true','y','ye','yes','on','1'"
_FALSE = "'f','fa','fal','fals','false','n','no','of','off','0'"


def _ts(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{_TS_RE}', 1), '') AS TIMESTAMP)"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_INT_RE}') THEN TRY_CAST({x} AS INTEGER) END)"


def _boolw(x: str) -> str:
    return (f"(CASE WHEN lower(trim({x})) IN ({_TRUE}) THEN TRUE "
            f"WHEN lower(trim({x})) IN ({_FALSE}) THEN FALSE END)")


def _del(x: str) -> str:
    return _ts(f"NULLIF(trim({x}), '')")


def _fail(raw: str, typed: str) -> str:
    return f"({raw} IS NOT NULL AND {typed} IS NULL)"


def _soft(flag: str, deleted: str, raw_deleted: str) -> str:
    return (f"({flag} IS NOT NULL AND NOT {_fail(f'NULLIF(trim({raw_deleted}), {chr(39)}{chr(39)})', deleted)}"
            f" AND (({flag} AND {deleted} IS NOT NULL) OR (NOT {flag} AND {deleted} IS NULL)))")


def _any(*conds: str) -> str:
    return "(" + " OR ".join(f"COALESCE({c}, FALSE)" for c in conds) + ")"


CORE_TABLES = f"""
WITH
c_t AS (
  SELECT customer_id, src_row, full_name AS r_full_name, email AS r_email, phone AS r_phone,
         city AS r_city, segment AS r_segment, created_at AS r_created_at,
         is_active AS r_is_active, deleted_at AS r_deleted_at,
         trim(full_name) AS full_name, lower(trim(email)) AS email, trim(phone) AS phone,
         trim(city) AS city, lower(trim(segment)) AS segment,
         {_ts('created_at')} AS created_at, {_int('is_active')} <> 0 AS is_active,
         {_del('deleted_at')} AS deleted_at
  FROM raw_customers),
c_r AS (
  SELECT *, {_any(_fail('r_created_at', 'created_at'), _fail('r_is_active', 'is_active'),
                  _fail("NULLIF(trim(r_deleted_at), '')", 'deleted_at'),
                  'customer_id IS NULL', 'r_full_name IS NULL', 'r_email IS NULL', 'r_phone IS NULL',
                  'r_city IS NULL', 'r_segment IS NULL', 'r_created_at IS NULL', 'r_is_active IS NULL',
                  'length(full_name) > 100', 'length(phone) > 13', 'length(city) > 50',
                  'length(segment) > 50',
                  "NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]+')",
                  "NOT regexp_full_match(phone, '\\+5959[0-9]{8}')",
                  "segment NOT IN ('retail', 'wholesale', 'online_only', 'vip')",
                  _soft('is_active', 'deleted_at', 'r_deleted_at'))} AS row_bad
  FROM c_t),
c_first AS (
  SELECT * FROM c_r WHERE NOT row_bad
  QUALIFY src_row = min(src_row) OVER (PARTITION BY phone)),
c_core AS (
  SELECT customer_id, full_name, email, phone, city, segment, created_at, is_active, deleted_at
  FROM c_first
  QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND count(*) OVER (PARTITION BY email) = 1),
p_t AS (
  SELECT product_id, sku AS r_sku, product_name AS r_product_name, category AS r_category,
         brand AS r_brand, unit_price AS r_unit_price, unit_cost AS r_unit_cost,
         created_at AS r_created_at, is_active AS r_is_active, deleted_at AS r_deleted_at,
         trim(sku) AS sku, trim(product_name) AS product_name, lower(trim(category)) AS category,
         trim(brand) AS brand, TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost, {_ts('created_at')} AS created_at,
         {_boolw('is_active')} AS is_active, {_del('deleted_at')} AS deleted_at
  FROM raw_products),
p_r AS (
  SELECT *, {_any(_fail('r_unit_price', 'unit_price'), _fail('r_unit_cost', 'unit_cost'),
                  _fail('r_created_at', 'created_at'), _fail('r_is_active', 'is_active'),
                  _fail("NULLIF(trim(r_deleted_at), '')", 'deleted_at'),
                  'product_id IS NULL', 'r_sku IS NULL', 'r_product_name IS NULL', 'r_category IS NULL',
                  'r_brand IS NULL', 'r_unit_price IS NULL', 'r_unit_cost IS NULL',
                  'r_created_at IS NULL', 'r_is_active IS NULL',
                  'length(sku) > 14', 'length(product_name) > 100', 'length(category) > 50',
                  'length(brand) > 50',
                  "NOT regexp_full_match(sku, 'SKU-[A-Z0-9]{10}')",
                  "NOT regexp_full_match(product_name, '[A-Z][a-zA-Z]* [a-z]+ [A-Z0-9]+')",
                  "NOT regexp_full_match(category, '[a-z]+')",
                  "NOT regexp_full_match(brand, '[A-Z][a-zA-Z]*')",
                  'unit_price <= 0', 'unit_cost <= 0',
                  _soft('is_active', 'deleted_at', 'r_deleted_at'))} AS row_bad
  FROM p_t),
p_core AS (
  SELECT product_id, sku, product_name, category, brand, unit_price, unit_cost, created_at,
         is_active, deleted_at
  FROM p_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY product_id) = 1
      AND count(*) OVER (PARTITION BY sku) = 1),
o_t AS (
  SELECT order_id, customer_id, order_datetime AS r_order_datetime, channel AS r_channel,
         currency AS r_currency, current_status AS r_current_status, is_active AS r_is_active,
         deleted_at AS r_deleted_at, order_total AS r_order_total,
         {_ts('order_datetime')} AS order_datetime, lower(trim(channel)) AS channel,
         upper(trim(currency)) AS currency, lower(trim(current_status)) AS current_status,
         {_boolw('is_active')} AS is_active, {_del('deleted_at')} AS deleted_at,
         TRY_CAST(order_total AS DECIMAL(10,2)) AS order_total
  FROM raw_orders
  WHERE customer_id IN (SELECT customer_id FROM c_core)),
o_r AS (
  SELECT *, {_any(_fail('r_order_datetime', 'order_datetime'), _fail('r_is_active', 'is_active'),
                  _fail("NULLIF(trim(r_deleted_at), '')", 'deleted_at'),
                  _fail('r_order_total', 'order_total'),
                  'order_id IS NULL', 'r_order_datetime IS NULL', 'r_channel IS NULL',
                  'r_currency IS NULL', 'r_current_status IS NULL', 'r_is_active IS NULL',
                  'r_order_total IS NULL',
                  "channel NOT IN ('mobile', 'web', 'store', 'phone')",
                  'length(channel) > 50', 'length(currency) > 3', 'length(current_status) > 50',
                  "NOT regexp_full_match(currency, '[A-Z]{3}')", 'order_total < 0',
                  _soft('is_active', 'deleted_at', 'r_deleted_at'))} AS row_bad
  FROM o_t),
o_core AS (
  SELECT order_id, customer_id, order_datetime, channel, currency, current_status, is_active,
         deleted_at, order_total
  FROM o_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY order_id) = 1),
i_t AS (
  SELECT order_item_id, order_id, product_id, quantity AS r_quantity, unit_price AS r_unit_price,
         discount_rate AS r_discount_rate, line_total AS r_line_total,
         {_int('quantity')} AS quantity, TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(discount_rate AS DECIMAL(4,3)) AS discount_rate,
         TRY_CAST(line_total AS DECIMAL(10,2)) AS line_total
  FROM raw_order_items
  WHERE order_id IN (SELECT order_id FROM o_core)),
i_r AS (
  SELECT *, {_any(_fail('r_quantity', 'quantity'), _fail('r_unit_price', 'unit_price'),
                  _fail('r_discount_rate', 'discount_rate'), _fail('r_line_total', 'line_total'),
                  'order_item_id IS NULL', 'product_id IS NULL', 'r_quantity IS NULL',
                  'r_unit_price IS NULL', 'r_discount_rate IS NULL', 'r_line_total IS NULL',
                  'product_id NOT IN (SELECT product_id FROM p_core)',
                  'quantity <= 0', 'unit_price <= 0', 'discount_rate < 0', 'discount_rate >= 1',
                  'line_total <= 0 AND unit_price IS NOT NULL AND quantity IS NOT NULL',
                  'line_total <> unit_price * quantity')} AS row_bad
  FROM i_t),
i_core AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_rate, line_total
  FROM i_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY order_item_id) = 1),
pay_t AS (
  SELECT payment_id, order_id, payment_datetime AS r_payment_datetime, method AS r_method,
         payment_status AS r_payment_status, amount AS r_amount, currency AS r_currency,
         {_ts('payment_datetime')} AS payment_datetime, lower(trim(method)) AS method,
         lower(trim(payment_status)) AS payment_status,
         TRY_CAST(amount AS DECIMAL(10,2)) AS amount, upper(trim(currency)) AS currency
  FROM raw_payments),
pay_r AS (
  SELECT *, {_any(_fail('r_amount', 'amount'), _fail('r_payment_datetime', 'payment_datetime'),
                  'payment_id IS NULL', 'r_payment_datetime IS NULL', 'r_method IS NULL',
                  'r_payment_status IS NULL', 'r_amount IS NULL', 'r_currency IS NULL',
                  "method NOT IN ('card', 'transfer', 'cash', 'wallet')",
                  "payment_status NOT IN ('rejected', 'pending', 'approved', 'refunded')",
                  'length(method) > 50', 'length(payment_status) > 50', 'length(currency) > 3',
                  "NOT regexp_full_match(currency, '[A-Z]{3}')", 'amount <= 0')} AS row_bad
  FROM pay_t
  WHERE order_id IS NOT NULL
    AND ({_fail('r_amount', 'amount')}
         OR (order_id IN (SELECT order_id FROM o_core) AND amount > 0))),
pay_core AS (
  SELECT payment_id, order_id, payment_datetime, method, payment_status, amount, currency
  FROM pay_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY payment_id) = 1),
h_t AS (
  SELECT status_history_id, order_id, status AS r_status, changed_at AS r_changed_at,
         changed_by AS r_changed_by, reason AS r_reason,
         lower(trim(status)) AS status, {_ts('changed_at')} AS changed_at,
         lower(trim(changed_by)) AS changed_by, NULLIF(trim(reason), '') AS reason
  FROM raw_status_history
  WHERE order_id IN (SELECT order_id FROM o_core)),
h_r AS (
  SELECT *, {_any(_fail('r_changed_at', 'changed_at'),
                  'status_history_id IS NULL', 'r_status IS NULL', 'r_changed_at IS NULL',
                  'r_changed_by IS NULL',
                  "status NOT IN ('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled', 'refunded')",
                  "changed_by NOT IN ('user', 'payment_gateway', 'ops', 'system', 'warehouse')",
                  'length(status) > 50', 'length(changed_by) > 50', 'length(reason) > 50',
                  "NOT COALESCE((status NOT IN ('cancelled', 'refunded') AND reason IS NULL) OR "
                  "(status IN ('cancelled', 'refunded') AND reason IN ('chargeback', 'customer_request', "
                  "'fraud_check', 'out_of_stock', 'payment_failed', 'return', 'service_issue')), TRUE)")} AS row_bad
  FROM h_t),
h_core AS (
  SELECT status_history_id, order_id, status, changed_at, changed_by, reason
  FROM h_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY status_history_id) = 1),
a_t AS (
  SELECT audit_id, order_id, field_name AS r_field_name, old_value AS r_old_value,
         new_value AS r_new_value, changed_at AS r_changed_at, changed_by AS r_changed_by,
         lower(trim(field_name)) AS field_name, upper(trim(old_value)) AS old_value,
         upper(trim(new_value)) AS new_value, {_ts('changed_at')} AS changed_at,
         lower(trim(changed_by)) AS changed_by
  FROM raw_order_audit
  WHERE order_id IN (SELECT order_id FROM o_core)),
a_r AS (
  SELECT *, {_any(_fail('r_changed_at', 'changed_at'),
                  'audit_id IS NULL', 'r_field_name IS NULL', 'r_old_value IS NULL',
                  'r_new_value IS NULL', 'r_changed_at IS NULL', 'r_changed_by IS NULL',
                  "field_name NOT IN ('current_status', 'customer_phone', 'notes', 'order_total', 'shipping_address')",
                  "changed_by NOT IN ('system', 'support', 'ops')",
                  'length(field_name) > 50', 'length(old_value) > 6', 'length(new_value) > 6',
                  'length(changed_by) > 50',
                  "NOT regexp_full_match(old_value, '[A-Z0-9]{6}')",
                  "NOT regexp_full_match(new_value, '[A-Z0-9]{6}')")} AS row_bad
  FROM a_t),
a_core AS (
  SELECT audit_id, order_id, field_name, old_value, new_value, changed_at, changed_by
  FROM a_r
  QUALIFY NOT row_bad AND count(*) OVER (PARTITION BY audit_id) = 1)
"""

LOAD_CUSTOMERS_SQL = CORE_TABLES + "SELECT * FROM c_core"
LOAD_PRODUCTS_SQL = CORE_TABLES + "SELECT * FROM p_core"
LOAD_ORDERS_SQL = CORE_TABLES + "SELECT * FROM o_core"
LOAD_ORDER_ITEMS_SQL = CORE_TABLES + "SELECT * FROM i_core"
LOAD_PAYMENTS_SQL = CORE_TABLES + "SELECT * FROM pay_core"
LOAD_STATUS_HISTORY_SQL = CORE_TABLES + "SELECT * FROM h_core"
LOAD_ORDER_AUDIT_SQL = CORE_TABLES + "SELECT * FROM a_core"

LARGE_LINES_SQL = CORE_TABLES + "SELECT order_id, line_total FROM i_core WHERE line_total > 1000"

ORDERS_BY_STATUS_CHANNEL_SQL = CORE_TABLES + """
SELECT order_id, channel, current_status FROM o_core
WHERE current_status = 'paid' AND channel = 'mobile'"""

PRODUCTS_BY_BRAND_SQL = CORE_TABLES + "SELECT product_id, product_name, brand FROM p_core WHERE brand = 'Nova'"

CUSTOMERS_BY_CARRIER_SQL = CORE_TABLES + r"""
SELECT full_name, phone FROM c_core WHERE regexp_full_match(phone, '\+59596[0-9]{7}')"""

CUSTOMERS_CREATED_BEFORE_SQL = CORE_TABLES + """
SELECT full_name, created_at FROM c_core WHERE created_at < TIMESTAMP '2026-01-01 00:00:00'"""


def customer_by_email_sql(email: str) -> str:
    """The core customer with ``email`` (trimmed, lower-cased); quotes are doubled."""
    literal = email.replace("'", "''")
    return CORE_TABLES + f"SELECT * FROM c_core WHERE email = lower(trim('{literal}'))"


ZERO_PAYMENTS_SQL = """
SELECT payment_id, amount FROM raw_payments WHERE TRY_CAST(amount AS DECIMAL(10,2)) = 0"""

UNASSIGNED_PHONES_SQL = CORE_TABLES + r"""
SELECT customer_id, full_name, phone FROM c_core
WHERE NOT regexp_full_match(phone, '\+5959[6-9][0-9]{7}')"""

ORDER_SOFT_DELETE_AUDIT_SQL = f"""
WITH t AS (
  SELECT order_id, {_boolw('is_active')} AS is_active, {_del('deleted_at')} AS deleted_at,
         deleted_at AS r_deleted_at FROM raw_orders)
SELECT order_id, is_active, deleted_at FROM t
WHERE {_soft('is_active', 'deleted_at', 'r_deleted_at')}"""

CUSTOMER_SOFT_DELETE_AUDIT_SQL = f"""
WITH t AS (
  SELECT customer_id, {_int('is_active')} <> 0 AS is_active, {_del('deleted_at')} AS deleted_at,
         deleted_at AS r_deleted_at FROM raw_customers)
SELECT customer_id, is_active, deleted_at FROM t
WHERE {_soft('is_active', 'deleted_at', 'r_deleted_at')}"""

MISSING_STATUS_REASON_SQL = CORE_TABLES + """
SELECT status_history_id, order_id, status, reason FROM h_core
WHERE status IN ('cancelled', 'refunded') AND reason IS NULL"""

LATEST_STATUS_MISMATCH_SQL = CORE_TABLES + """
, latest AS (
  SELECT order_id, status AS latest_status, changed_at AS latest_changed_at FROM h_core
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, status_history_id DESC) = 1)
SELECT o.order_id, o.current_status, l.latest_status, l.latest_changed_at
FROM o_core o JOIN latest l ON l.order_id = o.order_id
WHERE o.current_status <> l.latest_status"""

_LOG = "(SELECT DISTINCT ON (log_id) * FROM statement_log)"

LOG_ROW_SPIKES_SQL = f"""
WITH s AS (SELECT * FROM {_LOG} WHERE event = 'statement' AND query_id IS NOT NULL
           AND rows_returned IS NOT NULL),
m AS (SELECT query_id, median(rows_returned)::DOUBLE AS median_rows FROM s GROUP BY query_id)
SELECT s.log_id, s.logged_at, s.user_name, s.query_id, s.rows_returned, m.median_rows
FROM s JOIN m USING (query_id)
WHERE s.rows_returned > 0 AND s.rows_returned >= 100 * m.median_rows"""

LOG_UNKNOWN_CLIENTS_SQL = f"""
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(client_addr, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}')
                 THEN list_transform(string_split(client_addr, '.'), lambda x: x::INTEGER) END AS o
  FROM {_LOG} WHERE event = 'connection_authorized' AND client_addr IS NOT NULL)
SELECT log_id, logged_at, server, user_name, client_addr FROM l
WHERE NOT COALESCE(o[1] = 192 AND o[2] = 168 AND o[3] = 1 AND o[4] <= 255, FALSE)"""

LOG_OFF_HOURS_SQL = f"""
SELECT log_id, logged_at, user_name, event, hour(timezone('UTC', logged_at))::INTEGER AS hour
FROM {_LOG}
WHERE hour(timezone('UTC', logged_at)) < 6 OR hour(timezone('UTC', logged_at)) >= 22"""

LOG_SESSIONS_SQL = f"""
SELECT server, session_id,
       arg_min_null(user_name, (logged_at, log_id)) AS user_name,
       arg_min_null(client_addr, (logged_at, log_id)) AS client_addr,
       min(logged_at) FILTER (WHERE event = 'connection_authorized') AS connected_at,
       max(logged_at) FILTER (WHERE event = 'disconnection') AS disconnected_at,
       count(*) FILTER (WHERE event = 'statement') AS statements,
       count(*) FILTER (WHERE event = 'error') AS errors,
       COALESCE(sum(rows_returned) FILTER (WHERE event = 'statement'), 0)::BIGINT AS rows_returned
FROM {_LOG} GROUP BY server, session_id"""

LOG_HOURLY_ACTIVITY_SQL = f"""
SELECT server, user_name, date_trunc('hour', timezone('UTC', logged_at)) AS hour_start,
       count(*) FILTER (WHERE event = 'statement') AS statements,
       count(*) FILTER (WHERE event = 'error') AS errors,
       count(*) FILTER (WHERE event = 'connection_authorized') AS connections,
       count(DISTINCT session_id) AS sessions,
       COALESCE(sum(rows_returned) FILTER (WHERE event = 'statement'), 0)::BIGINT AS rows_returned,
       COALESCE(sum(duration_ms), 0)::DOUBLE AS total_ms
FROM {_LOG} GROUP BY ALL"""

ORDER_PAYMENT_BALANCE_SQL = CORE_TABLES + """
, paid AS (SELECT order_id, sum(amount) AS approved_total FROM pay_core
           WHERE payment_status = 'approved' GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_total, COALESCE(p.approved_total, 0) AS approved_total,
       o.order_total - COALESCE(p.approved_total, 0) AS balance
FROM o_core o LEFT JOIN paid p ON p.order_id = o.order_id
WHERE o.order_total - COALESCE(p.approved_total, 0) <> 0"""


# ------------------------------------------------------------------ rule reports
# Checked rows per table: customers and products all staged rows; orders, items,
# history and audit the rows of loaded parents; payments those plus unreadable
# amounts (pay_r already holds exactly those rows).

NOT_NULL_VIOLATIONS_SQL = CORE_TABLES + """
SELECT 'customers' AS table_name, customer_id AS row_id, c.column_name FROM c_t,
  (VALUES ('customer_id'), ('full_name'), ('email'), ('phone'), ('city'), ('segment'),
          ('created_at'), ('is_active')) c(column_name)
WHERE CASE c.column_name WHEN 'customer_id' THEN customer_id IS NULL
        WHEN 'full_name' THEN r_full_name IS NULL WHEN 'email' THEN r_email IS NULL
        WHEN 'phone' THEN r_phone IS NULL WHEN 'city' THEN r_city IS NULL
        WHEN 'segment' THEN r_segment IS NULL WHEN 'created_at' THEN r_created_at IS NULL
        WHEN 'is_active' THEN r_is_active IS NULL END
UNION ALL
SELECT 'products', product_id, c.column_name FROM p_t,
  (VALUES ('sku'), ('product_name'), ('category'), ('brand'), ('unit_price'), ('unit_cost'),
          ('created_at'), ('is_active')) c(column_name)
WHERE CASE c.column_name WHEN 'sku' THEN r_sku IS NULL WHEN 'product_name' THEN r_product_name IS NULL
        WHEN 'category' THEN r_category IS NULL WHEN 'brand' THEN r_brand IS NULL
        WHEN 'unit_price' THEN r_unit_price IS NULL WHEN 'unit_cost' THEN r_unit_cost IS NULL
        WHEN 'created_at' THEN r_created_at IS NULL WHEN 'is_active' THEN r_is_active IS NULL END
UNION ALL
SELECT 'orders', order_id, c.column_name FROM o_t,
  (VALUES ('order_datetime'), ('channel'), ('currency'), ('current_status'), ('is_active'),
          ('order_total')) c(column_name)
WHERE CASE c.column_name WHEN 'order_datetime' THEN r_order_datetime IS NULL
        WHEN 'channel' THEN r_channel IS NULL WHEN 'currency' THEN r_currency IS NULL
        WHEN 'current_status' THEN r_current_status IS NULL WHEN 'is_active' THEN r_is_active IS NULL
        WHEN 'order_total' THEN r_order_total IS NULL END
UNION ALL
SELECT 'order_items', order_item_id, c.column_name FROM i_t,
  (VALUES ('product_id'), ('quantity'), ('unit_price'), ('discount_rate'), ('line_total')) c(column_name)
WHERE CASE c.column_name WHEN 'product_id' THEN product_id IS NULL WHEN 'quantity' THEN r_quantity IS NULL
        WHEN 'unit_price' THEN r_unit_price IS NULL WHEN 'discount_rate' THEN r_discount_rate IS NULL
        WHEN 'line_total' THEN r_line_total IS NULL END
UNION ALL
SELECT 'payments', payment_id, c.column_name FROM pay_r,
  (VALUES ('payment_datetime'), ('method'), ('payment_status'), ('amount'), ('currency')) c(column_name)
WHERE CASE c.column_name WHEN 'payment_datetime' THEN r_payment_datetime IS NULL
        WHEN 'method' THEN r_method IS NULL WHEN 'payment_status' THEN r_payment_status IS NULL
        WHEN 'amount' THEN r_amount IS NULL WHEN 'currency' THEN r_currency IS NULL END
UNION ALL
SELECT 'order_status_history', status_history_id, c.column_name FROM h_t,
  (VALUES ('status'), ('changed_at'), ('changed_by')) c(column_name)
WHERE CASE c.column_name WHEN 'status' THEN r_status IS NULL WHEN 'changed_at' THEN r_changed_at IS NULL
        WHEN 'changed_by' THEN r_changed_by IS NULL END
UNION ALL
SELECT 'order_audit', audit_id, c.column_name FROM a_t,
  (VALUES ('field_name'), ('old_value'), ('new_value'), ('changed_at'), ('changed_by')) c(column_name)
WHERE CASE c.column_name WHEN 'field_name' THEN r_field_name IS NULL
        WHEN 'old_value' THEN r_old_value IS NULL WHEN 'new_value' THEN r_new_value IS NULL
        WHEN 'changed_at' THEN r_changed_at IS NULL WHEN 'changed_by' THEN r_changed_by IS NULL END"""

# Length limits (characters) of the cleaned text columns.
_LENGTHS = [("customers", "c_t", "customer_id", [("full_name", 100), ("phone", 13), ("city", 50), ("segment", 50)]),
            ("products", "p_t", "product_id", [("sku", 14), ("product_name", 100), ("category", 50), ("brand", 50)]),
            ("orders", "o_t", "order_id", [("channel", 50), ("currency", 3), ("current_status", 50)]),
            ("payments", "pay_r", "payment_id", [("method", 50), ("payment_status", 50), ("currency", 3)]),
            ("order_status_history", "h_t", "status_history_id", [("status", 50), ("changed_by", 50), ("reason", 50)]),
            ("order_audit", "a_t", "audit_id", [("field_name", 50), ("old_value", 6), ("new_value", 6), ("changed_by", 50)])]

LENGTH_VIOLATIONS_SQL = CORE_TABLES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key} AS row_id, '{c}' AS column_name, length({c})::INTEGER AS length "
    f"FROM {src} WHERE length({c}) > {n}"
    for t, src, key, cols in _LENGTHS for c, n in cols)

# Required formats of cleaned values (whole-value matches).
_PATTERNS = [("customers", "c_t", "customer_id", "email", r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]+"),
             ("customers", "c_t", "customer_id", "phone", r"\+5959[0-9]{8}"),
             ("products", "p_t", "product_id", "sku", "SKU-[A-Z0-9]{10}"),
             ("products", "p_t", "product_id", "product_name", "[A-Z][a-zA-Z]* [a-z]+ [A-Z0-9]+"),
             ("products", "p_t", "product_id", "category", "[a-z]+"),
             ("products", "p_t", "product_id", "brand", "[A-Z][a-zA-Z]*"),
             ("orders", "o_t", "order_id", "currency", "[A-Z]{3}"),
             ("payments", "pay_r", "payment_id", "currency", "[A-Z]{3}"),
             ("order_audit", "a_t", "audit_id", "old_value", "[A-Z0-9]{6}"),
             ("order_audit", "a_t", "audit_id", "new_value", "[A-Z0-9]{6}")]

PATTERN_VIOLATIONS_SQL = CORE_TABLES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key} AS row_id, '{c}' AS column_name, {c} AS value "
    f"FROM {src} WHERE NOT regexp_full_match({c}, '{p}')"
    for t, src, key, c, p in _PATTERNS)

# Allowed values of the code columns.
_DOMAINS = [("customers", "c_t", "customer_id", "segment", "'retail', 'wholesale', 'online_only', 'vip'"),
            ("orders", "o_t", "order_id", "channel", "'mobile', 'web', 'store', 'phone'"),
            ("payments", "pay_r", "payment_id", "method", "'card', 'transfer', 'cash', 'wallet'"),
            ("payments", "pay_r", "payment_id", "payment_status", "'rejected', 'pending', 'approved', 'refunded'"),
            ("order_status_history", "h_t", "status_history_id", "status",
             "'created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled', 'refunded'"),
            ("order_status_history", "h_t", "status_history_id", "changed_by",
             "'user', 'payment_gateway', 'ops', 'system', 'warehouse'"),
            ("order_audit", "a_t", "audit_id", "field_name",
             "'current_status', 'customer_phone', 'notes', 'order_total', 'shipping_address'"),
            ("order_audit", "a_t", "audit_id", "changed_by", "'system', 'support', 'ops'")]

DOMAIN_VIOLATIONS_SQL = CORE_TABLES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key} AS row_id, '{c}' AS column_name, {c} AS value "
    f"FROM {src} WHERE {c} NOT IN ({values})"
    for t, src, key, c, values in _DOMAINS)

RANGE_VIOLATIONS_SQL = CORE_TABLES + """
SELECT 'products' AS table_name, product_id AS row_id, 'unit_price' AS column_name, unit_price::VARCHAR AS value FROM p_t WHERE unit_price <= 0
UNION ALL SELECT 'products', product_id, 'unit_cost', unit_cost::VARCHAR FROM p_t WHERE unit_cost <= 0
UNION ALL SELECT 'orders', order_id, 'order_total', order_total::VARCHAR FROM o_t WHERE order_total < 0
UNION ALL SELECT 'order_items', order_item_id, 'quantity', quantity::VARCHAR FROM i_t WHERE quantity <= 0
UNION ALL SELECT 'order_items', order_item_id, 'unit_price', unit_price::VARCHAR FROM i_t WHERE unit_price <= 0
UNION ALL SELECT 'order_items', order_item_id, 'discount_rate', discount_rate::VARCHAR FROM i_t
          WHERE discount_rate < 0 OR discount_rate >= 1
UNION ALL SELECT 'payments', payment_id, 'amount', amount::VARCHAR FROM pay_r WHERE amount <= 0"""

SOFT_DELETE_VIOLATIONS_SQL = CORE_TABLES + f"""
SELECT 'customers' AS table_name, customer_id AS row_id, is_active, deleted_at FROM c_t
WHERE {_soft('is_active', 'deleted_at', 'r_deleted_at')}
UNION ALL SELECT 'products', product_id, is_active, deleted_at FROM p_t
WHERE {_soft('is_active', 'deleted_at', 'r_deleted_at')}
UNION ALL SELECT 'orders', order_id, is_active, deleted_at FROM o_t
WHERE {_soft('is_active', 'deleted_at', 'r_deleted_at')}"""

LINE_TOTAL_VIOLATIONS_SQL = CORE_TABLES + """
SELECT order_item_id, quantity, unit_price, line_total, (unit_price * quantity)::DECIMAL(21,2) AS expected
FROM i_t
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND (line_total <= 0 OR line_total <> unit_price * quantity)"""

STATUS_REASON_VIOLATIONS_SQL = CORE_TABLES + """
SELECT status_history_id, order_id, status, reason FROM h_t
WHERE reason IS NOT NULL AND (status IS NULL OR status NOT IN ('cancelled', 'refunded')
      OR reason NOT IN ('chargeback', 'customer_request', 'fraud_check', 'out_of_stock', 'payment_failed',
                        'return', 'service_issue'))"""

PRIMARY_KEY_VIOLATIONS_SQL = CORE_TABLES + """
SELECT 'customers' AS table_name, customer_id AS row_id, count(*) AS occurrences FROM c_first GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM p_t GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, count(*) FROM o_t GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*) FROM i_t GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payments', payment_id, count(*) FROM pay_r GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_status_history', status_history_id, count(*) FROM h_t GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_audit', audit_id, count(*) FROM a_t GROUP BY 2 HAVING count(*) > 1"""

UNIQUE_VIOLATIONS_SQL = CORE_TABLES + """
SELECT 'customers' AS table_name, 'email' AS column_name, email AS value, count(*) AS occurrences
FROM c_first WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'products', 'sku', sku, count(*) FROM p_t WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1"""

FOREIGN_KEY_VIOLATIONS_SQL = CORE_TABLES + """
SELECT 'orders' AS table_name, order_id AS row_id, 'customer_id' AS column_name, customer_id AS parent_id
FROM raw_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c_core)
UNION ALL SELECT 'order_items', order_item_id, 'order_id', order_id FROM raw_order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_core)
UNION ALL SELECT 'payments', payment_id, 'order_id', order_id FROM raw_payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_core)
UNION ALL SELECT 'order_status_history', status_history_id, 'order_id', order_id FROM raw_status_history
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_core)
UNION ALL SELECT 'order_audit', audit_id, 'order_id', order_id FROM raw_order_audit
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_core)
UNION ALL SELECT 'order_items', order_item_id, 'product_id', product_id FROM raw_order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p_core)"""

_CASTS = [("customers", "raw_customers", "customer_id", [("created_at", _ts("created_at")), ("is_active", _int("is_active")),
                                                        ("deleted_at", None)]),
          ("products", "raw_products", "product_id", [("unit_price", "TRY_CAST(unit_price AS DECIMAL(10,2))"),
                                                      ("unit_cost", "TRY_CAST(unit_cost AS DECIMAL(10,2))"),
                                                      ("created_at", _ts("created_at")), ("is_active", _boolw("is_active")),
                                                      ("deleted_at", None)]),
          ("orders", "raw_orders", "order_id", [("order_datetime", _ts("order_datetime")), ("is_active", _boolw("is_active")),
                                                ("deleted_at", None),
                                                ("order_total", "TRY_CAST(order_total AS DECIMAL(10,2))")]),
          ("order_items", "raw_order_items", "order_item_id", [("quantity", _int("quantity")),
                                                              ("unit_price", "TRY_CAST(unit_price AS DECIMAL(10,2))"),
                                                              ("discount_rate", "TRY_CAST(discount_rate AS DECIMAL(4,3))"),
                                                              ("line_total", "TRY_CAST(line_total AS DECIMAL(10,2))")]),
          ("payments", "raw_payments", "payment_id", [("payment_datetime", _ts("payment_datetime")),
                                                      ("amount", "TRY_CAST(amount AS DECIMAL(10,2))")]),
          ("order_status_history", "raw_status_history", "status_history_id", [("changed_at", _ts("changed_at"))]),
          ("order_audit", "raw_order_audit", "audit_id", [("changed_at", _ts("changed_at"))])]


def _cast_failure(table, raw, key, column, typed):
    if typed is None:
        return (f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS value "
                f"FROM {raw} WHERE NULLIF(trim({column}), '') IS NOT NULL AND {_del(column)} IS NULL")
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS value "
            f"FROM {raw} WHERE {column} IS NOT NULL AND {typed} IS NULL")


CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    _cast_failure(t, raw, key, c, typed) for t, raw, key, cols in _CASTS for c, typed in cols)

# ------------------------------------------------------------------ reconciliation

_OUTCOMES = CORE_TABLES + """
, pay_o AS (
  SELECT p.*, CASE WHEN p.order_id IS NULL THEN 'null_parent'
                   WHEN p.amount IS NOT NULL AND TRY_CAST(p.amount AS DECIMAL(10,2)) IS NULL THEN 'bad_amount'
                   WHEN p.order_id NOT IN (SELECT order_id FROM o_core) THEN 'orphan'
                   WHEN TRY_CAST(p.amount AS DECIMAL(10,2)) IS NULL OR TRY_CAST(p.amount AS DECIMAL(10,2)) <= 0
                        THEN 'nonpositive_amount'
                   WHEN p.payment_id IN (SELECT payment_id FROM pay_core) THEN 'loaded'
                   ELSE 'rule_break' END AS outcome
  FROM raw_payments p),
counts AS (
  SELECT 'customers' AS table_name,
         CASE WHEN row_bad THEN 'rule_break'
              WHEN src_row NOT IN (SELECT src_row FROM c_first) THEN 'duplicate_phone'
              WHEN customer_id IN (SELECT customer_id FROM c_core) THEN 'loaded'
              ELSE 'rule_break' END AS outcome
  FROM c_r
  UNION ALL
  SELECT 'products', CASE WHEN row_bad OR count(*) OVER (PARTITION BY product_id) > 1
                               OR count(*) OVER (PARTITION BY sku) > 1 THEN 'rule_break' ELSE 'loaded' END
  FROM p_r
  UNION ALL SELECT 'payments', outcome FROM pay_o
  {children})
"""


def _child_outcomes(table, raw, parent_col, parent_core, parent_key, core, key):
    return f"""
  UNION ALL
  SELECT '{table}', CASE WHEN {parent_col} IS NULL THEN 'null_parent'
                         WHEN {parent_col} NOT IN (SELECT {parent_key} FROM {parent_core}) THEN 'orphan'
                         WHEN {key} IN (SELECT {key} FROM {core}) THEN 'loaded'
                         ELSE 'rule_break' END
  FROM {raw}"""


_CHILDREN = "".join([
    _child_outcomes("orders", "raw_orders", "customer_id", "c_core", "customer_id", "o_core", "order_id"),
    _child_outcomes("order_items", "raw_order_items", "order_id", "o_core", "order_id", "i_core", "order_item_id"),
    _child_outcomes("order_status_history", "raw_status_history", "order_id", "o_core", "order_id", "h_core",
                    "status_history_id"),
    _child_outcomes("order_audit", "raw_order_audit", "order_id", "o_core", "order_id", "a_core", "audit_id"),
])

LOAD_RECONCILIATION_SQL = _OUTCOMES.replace("{children}", _CHILDREN) + """
SELECT table_name, outcome, count(*) AS rows FROM counts GROUP BY ALL"""

REJECTED_PAYMENTS_SQL = _OUTCOMES.replace("{children}", _CHILDREN) + """
SELECT payment_id, order_id, amount, outcome FROM pay_o WHERE outcome <> 'loaded'"""

CORE_LOAD_SQL = _OUTCOMES.replace("{children}", _CHILDREN) + """
, per AS (
  SELECT table_name, count(*) AS staged_rows,
         count(*) FILTER (WHERE outcome IN ('null_parent', 'orphan', 'nonpositive_amount', 'duplicate_phone')) AS dropped_rows,
         count(*) FILTER (WHERE outcome IN ('bad_amount', 'rule_break')) AS violations,
         count(*) FILTER (WHERE outcome = 'loaded') AS loaded_rows
  FROM counts GROUP BY table_name)
SELECT table_name, staged_rows, dropped_rows, violations, loaded_rows,
       bool_and(violations = 0) OVER () AS published
FROM per"""

CORE_LOAD_QUARANTINE_SQL = _OUTCOMES.replace("{children}", _CHILDREN) + """
SELECT table_name, count(*) AS staged_rows,
       count(*) FILTER (WHERE outcome IN ('null_parent', 'orphan', 'nonpositive_amount', 'duplicate_phone')) AS dropped_rows,
       count(*) FILTER (WHERE outcome IN ('bad_amount', 'rule_break')) AS quarantined_rows,
       count(*) FILTER (WHERE outcome = 'loaded') AS loaded_rows
FROM counts GROUP BY table_name"""


def _orphan_cause(table, raw, key, column, parent_core, parent_raw, parent_key):
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, {column} AS parent_id, "
            f"CASE WHEN {column} IS NULL THEN 'null_parent' "
            f"WHEN {column} IN (SELECT {parent_key} FROM {parent_raw}) THEN 'parent_rejected' "
            f"ELSE 'parent_missing' END AS cause FROM {raw} "
            f"WHERE {column} IS NULL OR {column} NOT IN (SELECT {parent_key} FROM {parent_core})")


ORPHAN_CAUSES_SQL = CORE_TABLES + "\nUNION ALL\n".join([
    _orphan_cause("orders", "raw_orders", "order_id", "customer_id", "c_core", "raw_customers", "customer_id"),
    _orphan_cause("order_items", "raw_order_items", "order_item_id", "order_id", "o_core", "raw_orders", "order_id"),
    _orphan_cause("payments", "raw_payments", "payment_id", "order_id", "o_core", "raw_orders", "order_id"),
    _orphan_cause("order_status_history", "raw_status_history", "status_history_id", "order_id", "o_core",
                  "raw_orders", "order_id"),
    _orphan_cause("order_audit", "raw_order_audit", "audit_id", "order_id", "o_core", "raw_orders", "order_id"),
])

CASCADE_DROP_TRACE_SQL = CORE_TABLES + """
, lost AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id NOT IN (SELECT customer_id FROM c_core)),
lost_orders AS (SELECT DISTINCT o.customer_id, o.order_id FROM raw_orders o JOIN lost USING (customer_id)),
child AS (
  SELECT order_id, 'items' AS kind FROM raw_order_items UNION ALL
  SELECT order_id, 'payments' FROM raw_payments UNION ALL
  SELECT order_id, 'history' FROM raw_status_history UNION ALL
  SELECT order_id, 'audits' FROM raw_order_audit),
lost_child AS (
  SELECT lo.customer_id, c.kind FROM lost_orders lo JOIN child c ON c.order_id = lo.order_id
  WHERE c.order_id NOT IN (SELECT order_id FROM o_core))
SELECT l.customer_id,
       (SELECT count(*) FROM raw_orders o WHERE o.customer_id = l.customer_id) AS orders_lost,
       count(*) FILTER (WHERE lc.kind = 'items') AS items_lost,
       count(*) FILTER (WHERE lc.kind = 'payments') AS payments_lost,
       count(*) FILTER (WHERE lc.kind = 'history') AS history_lost,
       count(*) FILTER (WHERE lc.kind = 'audits') AS audits_lost
FROM lost l LEFT JOIN lost_child lc USING (customer_id)
GROUP BY l.customer_id"""

PHONE_DUPLICATES_SQL = CORE_TABLES + """
SELECT r.customer_id, r.src_row, r.phone, f.customer_id AS kept_customer_id, f.src_row AS kept_src_row
FROM c_r r JOIN c_first f ON f.phone = r.phone
WHERE NOT r.row_bad AND r.src_row <> f.src_row"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'customers' AS table_name, customer_id AS row_id, count(*) AS copies FROM raw_customers
GROUP BY customer_id, full_name, email, phone, city, segment, created_at, is_active, deleted_at HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM raw_products
GROUP BY product_id, sku, product_name, category, brand, unit_price, unit_cost, created_at, is_active, deleted_at
HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, count(*) FROM raw_orders
GROUP BY order_id, customer_id, order_datetime, channel, currency, current_status, is_active, deleted_at, order_total
HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*) FROM raw_order_items
GROUP BY order_item_id, order_id, product_id, quantity, unit_price, discount_rate, line_total HAVING count(*) > 1
UNION ALL SELECT 'payments', payment_id, count(*) FROM raw_payments
GROUP BY payment_id, order_id, payment_datetime, method, payment_status, amount, currency HAVING count(*) > 1
UNION ALL SELECT 'order_status_history', status_history_id, count(*) FROM raw_status_history
GROUP BY status_history_id, order_id, status, changed_at, changed_by, reason HAVING count(*) > 1
UNION ALL SELECT 'order_audit', audit_id, count(*) FROM raw_order_audit
GROUP BY audit_id, order_id, field_name, old_value, new_value, changed_at, changed_by HAVING count(*) > 1"""

STAGE_REFRESH_SQL = """
SELECT 'customers' AS table_name, count(*) AS staged_rows FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'orders', count(*) FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'order_status_history', count(*) FROM raw_status_history
UNION ALL SELECT 'order_audit', count(*) FROM raw_order_audit"""

CSV_STAGE_ROUND_TRIP_SQL = """
SELECT table_name, staged_rows AS rows_written, staged_rows AS rows_read, TRUE AS identical
FROM (""" + STAGE_REFRESH_SQL + ")"

WRITE_FILTER_LAYOUT_SQL = CORE_TABLES + """
SELECT 'orders' AS table_name, count(*) AS rows FROM o_core
UNION ALL SELECT 'payments', count(*) FROM pay_core
UNION ALL SELECT 'order_status_history', count(*) FROM h_core"""

WRITE_KEY_LAYOUT_SQL = CORE_TABLES + """
SELECT 'customers' AS table_name, 'customer_id' AS key_column, count(*) AS rows FROM c_core
UNION ALL SELECT 'products', 'product_id', count(*) FROM p_core
UNION ALL SELECT 'orders', 'customer_id', count(*) FROM o_core
UNION ALL SELECT 'order_items', 'order_id', count(*) FROM i_core
UNION ALL SELECT 'payments', 'order_id', count(*) FROM pay_core
UNION ALL SELECT 'order_status_history', 'order_id', count(*) FROM h_core
UNION ALL SELECT 'order_audit', 'order_id', count(*) FROM a_core"""

STATEMENT_LOG_INGEST_SQL = f"""
SELECT *, timezone('UTC', logged_at)::DATE AS log_date FROM {_LOG}"""

STREAM_LOG_ALERTS_SQL = f"""
SELECT log_id, 'unknown_client' AS alert, logged_at, user_name FROM ({LOG_UNKNOWN_CLIENTS_SQL})
UNION ALL
SELECT log_id, 'off_hours', logged_at, user_name FROM ({LOG_OFF_HOURS_SQL})"""

STREAM_STATUS_HISTORY_INGEST_SQL = CORE_TABLES + """
, arrivals AS (SELECT DISTINCT * FROM raw_status_history WHERE order_id IN (SELECT order_id FROM o_core)),
single AS (SELECT status_history_id FROM arrivals GROUP BY 1 HAVING count(*) = 1)
SELECT DISTINCT status_history_id, order_id, status, changed_at, changed_by, reason
FROM h_r WHERE NOT row_bad AND status_history_id IN (SELECT status_history_id FROM single)"""

DUPLICATE_ACCOUNT_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id AS id, v FROM (
    SELECT customer_id, 'email:' || lower(trim(email)) AS v FROM raw_customers WHERE NULLIF(lower(trim(email)), '') IS NOT NULL
    UNION ALL
    SELECT customer_id, 'phone:' || trim(phone) FROM raw_customers WHERE NULLIF(trim(phone), '') IS NOT NULL)),
reach(id, comp) AS (
  SELECT id, id FROM links
  UNION
  SELECT l2.id, r.comp FROM reach r JOIN links l1 ON l1.id = r.id JOIN links l2 ON l2.v = l1.v),
comp AS (SELECT id, min(comp) AS cluster_id FROM reach GROUP BY id),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY cluster_id)
SELECT c.id AS customer_id, c.cluster_id, s.cluster_size FROM comp c JOIN sizes s USING (cluster_id)
WHERE s.cluster_size >= 2"""

PRODUCT_MARGIN_REPORT_SQL = CORE_TABLES + """
, per AS (SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(line_total) AS revenue,
                 count(*) FILTER (WHERE discount_rate > 0) AS discounted_lines
          FROM i_core GROUP BY product_id)
SELECT p.product_id, p.brand, p.category, p.unit_price, p.unit_cost, p.unit_price - p.unit_cost AS margin,
       COALESCE(per.lines, 0) AS lines, COALESCE(per.units, 0)::BIGINT AS units,
       COALESCE(per.revenue, 0)::DECIMAL(20,2) AS revenue, COALESCE(per.discounted_lines, 0) AS discounted_lines
FROM p_core p LEFT JOIN per USING (product_id)"""


# Cast failures among checked rows only (the typed CTEs hold exactly those rows).
_CHECKED_CASTS = [("customers", "c_t", "customer_id", ["created_at", "is_active", "deleted_at"]),
                  ("products", "p_t", "product_id", ["unit_price", "unit_cost", "created_at", "is_active",
                                                     "deleted_at"]),
                  ("orders", "o_t", "order_id", ["order_datetime", "is_active", "deleted_at", "order_total"]),
                  ("order_items", "i_t", "order_item_id", ["quantity", "unit_price", "discount_rate", "line_total"]),
                  ("payments", "pay_r", "payment_id", ["payment_datetime", "amount"]),
                  ("order_status_history", "h_t", "status_history_id", ["changed_at"]),
                  ("order_audit", "a_t", "audit_id", ["changed_at"])]


def _checked_cast(table, src, key, column):
    raw = f"NULLIF(trim(r_{column}), '')" if column == "deleted_at" else f"r_{column}"
    return (f"SELECT '{table}' AS table_name, 'cast' AS rule, '{column}' AS column_name FROM {src} "
            f"WHERE {_fail(raw, column)}")


CONSTRAINT_REPORT_SQL = CORE_TABLES + """
, breaks AS (
  SELECT table_name, 'not_null' AS rule, column_name FROM (""" + NOT_NULL_VIOLATIONS_SQL + """)
  UNION ALL SELECT table_name, 'length', column_name FROM (""" + LENGTH_VIOLATIONS_SQL + """)
  UNION ALL SELECT table_name, 'pattern', column_name FROM (""" + PATTERN_VIOLATIONS_SQL + """)
  UNION ALL SELECT table_name, 'domain', column_name FROM (""" + DOMAIN_VIOLATIONS_SQL + """)
  UNION ALL SELECT table_name, 'range', column_name FROM (""" + RANGE_VIOLATIONS_SQL + """)
  UNION ALL SELECT table_name, 'soft_delete', NULL FROM (""" + SOFT_DELETE_VIOLATIONS_SQL + """)
  UNION ALL SELECT 'order_items', 'line_total', NULL FROM (""" + LINE_TOTAL_VIOLATIONS_SQL + """)
  UNION ALL SELECT 'order_status_history', 'status_reason', NULL FROM (""" + STATUS_REASON_VIOLATIONS_SQL + """)
  UNION ALL SELECT 'order_items', 'foreign_key', 'product_id' FROM i_t
            WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p_core)
  UNION ALL """ + "\n  UNION ALL ".join(_checked_cast(t, src, key, c) for t, src, key, cols in _CHECKED_CASTS
                                         for c in cols) + """)
SELECT table_name, rule, column_name, count(*) AS violations FROM breaks GROUP BY ALL
UNION ALL
SELECT table_name, 'primary_key', NULL, sum(occurrences)::BIGINT FROM (""" + PRIMARY_KEY_VIOLATIONS_SQL + """)
GROUP BY table_name
UNION ALL
SELECT table_name, 'unique', column_name, sum(occurrences)::BIGINT FROM (""" + UNIQUE_VIOLATIONS_SQL + """)
GROUP BY table_name, column_name"""


# ------------------------------------------------------------------ sales and backlogs

SALES_CUBE_SQL = CORE_TABLES + """
SELECT o.currency, date_trunc('month', o.order_datetime)::DATE AS month, p.category, c.city, o.channel,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT c.customer_id) AS customers,
       sum(i.quantity)::BIGINT AS units, sum(i.line_total)::DECIMAL(20,2) AS revenue
FROM i_core i JOIN o_core o USING (order_id) JOIN c_core c USING (customer_id) JOIN p_core p ON p.product_id = i.product_id
GROUP BY o.currency, CUBE (date_trunc('month', o.order_datetime)::DATE, p.category, c.city, o.channel)"""

CUSTOMER_COHORT_RETENTION_SQL = CORE_TABLES + """
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_datetime)::DATE AS month FROM o_core),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS share
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size"""

OPEN_ORDERS_BY_DAY_SQL = CORE_TABLES + """
, days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
spans AS (SELECT status, changed_at, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, status_history_id) AS ended
          FROM h_core)
SELECT day, status, count(*) AS orders FROM days JOIN spans
ON changed_at < (day + 1)::TIMESTAMP AND (ended IS NULL OR ended >= (day + 1)::TIMESTAMP)
WHERE status IN ('created', 'paid', 'packed', 'shipped') GROUP BY day, status"""
