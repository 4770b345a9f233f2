"""Plain SQL statements of what the reports return, for testing.

Each constant is one DuckDB query over the raw tables, registered as views
under their raw names (``shoppers``, ``shop_orders``, ...). They restate the
definitions directly and naively, so that comparing them with the Spark plans (which
pre-aggregate, merge scans and rank with aggregates) checks the optimisations.

DuckDB has no NFKD function. ``strip_accents`` equals NFD folding over the
whole Latin range (U+0000-U+024F) except for the 32 characters with a
compatibility decomposition there, which are replaced first by their folded
form; text folding below is therefore exact for Latin-script text.
Recency uses the reference date 2024-04-01.
"""

from __future__ import annotations

import unicodedata

AS_OF = "DATE '2024-04-01'"

# White space as Python's str.isspace defines it (RE2 syntax).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TS = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?)?"


def _compat_pairs() -> list[tuple[str, str]]:
    """Latin characters whose NFKD differs from NFD, with their folded form."""
    pairs = []
    for cp in range(0x80, 0x250):
        ch = chr(cp)
        nfkd = unicodedata.normalize("NFKD", ch)
        if nfkd != unicodedata.normalize("NFD", ch):
            pairs.append((ch, "".join(c for c in nfkd if not unicodedata.combining(c))))
    return pairs


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def fold(expr: str) -> str:
    out = expr
    for src, dst in _compat_pairs():
        out = f"replace({out}, {_lit(src)}, {_lit(dst)})"
    return f"strip_accents({out})"


def squeeze(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{_WS}+', ' ', 'g'))"


def norm(expr: str) -> str:
    return f"lower({fold(squeeze(expr))})"


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def ts(expr: str) -> str:
    s = strip_ws(expr)
    return f"(CASE WHEN regexp_full_match({s}, '{_TS}') THEN TRY_CAST({s} AS TIMESTAMP) END)"


def days(start: str, end: str) -> str:
    return f"CAST(CAST({end} AS DATE) - CAST({start} AS DATE) AS BIGINT)"


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


RAW_OF_SILVER = {
    "silver_customers": "shoppers",
    "silver_orders": "shop_orders",
    "silver_order_items": "order_lines",
    "silver_payments": "order_payments",
    "silver_reviews": "order_reviews",
    "silver_products": "catalog_products",
    "silver_sellers": "merchants",
    "silver_geolocation": "zip_geo",
    "silver_category_translation": "category_names",
}


def silver_sql(src: dict[str, str] | None = None) -> dict[str, str]:
    """The nine silver tables as SQL over raw tables (or over CTEs standing in for them)."""
    src = {t: (src or {}).get(t, t) for t in RAW_OF_SILVER.values()}
    out = {}
    for name, sql in _SILVER_TEMPLATES.items():
        for raw, source in src.items():
            sql = sql.replace(f"__{raw}__", source)
        out[name] = sql
    return out


_SILVER_TEMPLATES = {
    "silver_customers": f"""SELECT DISTINCT customer_id, customer_unique_id,
        lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') AS customer_zip_code_prefix,
        {norm('customer_city')} AS customer_city, customer_state FROM __shoppers__""",
    "silver_orders": f"""SELECT DISTINCT order_id, customer_id, {norm('order_status')} AS order_status,
        {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
        {ts('order_approved_at')} AS order_approved_at,
        {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
        {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
        {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
        CAST(order_delivered_customer_date IS NOT NULL AS BIGINT) AS delivered FROM __shop_orders__""",
    "silver_order_items": f"""SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
        {ts('shipping_limit_date')} AS shipping_limit_date, price, freight_value FROM __order_lines__""",
    "silver_payments": f"""SELECT DISTINCT order_id, payment_sequential, {norm('payment_type')} AS payment_type,
        payment_installments, payment_value FROM __order_payments__""",
    "silver_reviews": f"""SELECT DISTINCT review_id, order_id, review_score, review_comment_title,
        review_comment_message, {ts('review_creation_date')} AS review_creation_date,
        {ts('review_answer_timestamp')} AS review_answer_timestamp FROM __order_reviews__""",
    "silver_products": f"""SELECT DISTINCT product_id, {norm('product_category_name')} AS product_category_name,
        product_name_length, product_description_length, product_photos_qty, product_weight_g,
        product_length_cm, product_height_cm, product_width_cm FROM __catalog_products__""",
    "silver_sellers": f"""SELECT DISTINCT seller_id, seller_zip_code_prefix, {norm('seller_city')} AS seller_city,
        seller_state FROM __merchants__""",
    "silver_geolocation": f"""SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
        {norm('geolocation_city')} AS geolocation_city, geolocation_state FROM __zip_geo__""",
    "silver_category_translation": f"""SELECT DISTINCT {norm('product_category_name')} AS product_category_name,
        {norm('product_category_name_english')} AS product_category_name_english FROM __category_names__""",
}
SILVER = silver_sql()


def with_ctes(body: str, **extra: str) -> str:
    """Prefix ``body`` with every silver CTE and any extra named CTEs."""
    parts = [f"{name} AS ({sql})" for name, sql in SILVER.items()]
    parts += [f"{name} AS ({sql})" for name, sql in extra.items()]
    return "WITH " + ",\n".join(parts) + "\n" + body


# -- column functions ------------------------------------------------------------
NORMALIZE_TEXT = (f"SELECT raw_value, {norm('raw_value')} AS clean_value "
                  "FROM (SELECT DISTINCT customer_city AS raw_value FROM shoppers)")
SQUEEZE_WHITESPACE = (f"SELECT raw_value, {squeeze('raw_value')} AS squeezed "
                      "FROM (SELECT DISTINCT review_comment_message AS raw_value FROM order_reviews)")
FOLD_ACCENTS = (f"SELECT raw_value, {fold('raw_value')} AS folded "
                "FROM (SELECT DISTINCT review_comment_message AS raw_value FROM order_reviews)")
COERCE_TIMESTAMPS = (f"SELECT raw_value, {ts('raw_value')} AS parsed "
                     "FROM (SELECT DISTINCT order_purchase_timestamp AS raw_value FROM shop_orders)")
PAD_ZIP_PREFIX = ("SELECT raw_value, lpad(CAST(raw_value AS VARCHAR), 5, '0') AS zip "
                  "FROM (SELECT DISTINCT customer_zip_code_prefix AS raw_value FROM shoppers)")
DELIVERED_FLAG = ("SELECT order_id, order_status, order_delivered_customer_date, "
                  "CAST(order_delivered_customer_date IS NOT NULL AS BIGINT) AS delivered FROM shop_orders")
DEDUP_ROWS = "SELECT DISTINCT * FROM shoppers"
CLEAN_TABLE = f"""SELECT DISTINCT review_id, order_id, review_score,
    {norm('review_comment_title')} AS review_comment_title, review_comment_message,
    {ts('review_creation_date')} AS review_creation_date,
    {ts('review_answer_timestamp')} AS review_answer_timestamp FROM order_reviews"""

# -- audits ----------------------------------------------------------------------------
_TS_COLUMNS = [
    ("shop_orders", "order_purchase_timestamp"), ("shop_orders", "order_approved_at"),
    ("shop_orders", "order_delivered_carrier_date"), ("shop_orders", "order_delivered_customer_date"),
    ("shop_orders", "order_estimated_delivery_date"), ("order_lines", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"), ("order_reviews", "review_answer_timestamp"),
]
TIMESTAMP_PARSE_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"count(CASE WHEN {c} IS NOT NULL AND {ts(c)} IS NULL THEN 1 END) AS unparsed FROM {t}"
    for t, c in _TS_COLUMNS)

DUPLICATE_AUDIT = with_ctes("\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {raw})) AS distinct_rows, "
    f"(SELECT count(*) FROM {silver}) AS silver_rows"
    for silver, raw in RAW_OF_SILVER.items()))

CITY_SPELLING_VARIANTS = f"""SELECT clean_city, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS raw_rows
FROM (SELECT customer_city, {norm('customer_city')} AS clean_city, count(*) AS n FROM shoppers GROUP BY customer_city)
GROUP BY clean_city"""

_RELATIONS = [
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
]
REFERENTIAL_INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS relation, (SELECT count(*) FROM {c}) AS child_rows, "
    f"(SELECT count(*) FROM {c} WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) "
    f"AS orphan_rows"
    for c, cc, p, pc in _RELATIONS)

# -- silver reports -------------------------------------------------------------------
DELIVERY_SUMMARY_BY_STATUS = with_ctes("""SELECT order_status, count(DISTINCT order_id) AS orders,
    count(DISTINCT CASE WHEN delivered = 1 THEN order_id END) AS delivered_orders,
    count(DISTINCT CASE WHEN delivered = 0 THEN order_id END) AS undelivered_orders
FROM silver_orders GROUP BY order_status""")

LATE_DELIVERIES = with_ctes(f"""SELECT DISTINCT order_id, customer_id,
    {days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS days_late
FROM silver_orders WHERE delivered = 1 AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
  AND {days('order_estimated_delivery_date', 'order_delivered_customer_date')} >= 1""")

REVIEW_ANSWER_DELAY = with_ctes("""SELECT review_score, count(*) AS reviews,
    CAST(sum(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) AS DOUBLE)
      / (count(*) * 3600000000.0) AS mean_hours
FROM silver_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY review_score""")

REVIEW_SCORES_BY_DELIVERY = with_ctes(f"""SELECT delivery_class, count(*) AS reviews,
    avg(review_score) AS mean_score,
    sum(CASE WHEN review_score IN (1, 2) THEN 1 ELSE 0 END) / count(review_score) AS share_low
FROM (SELECT r.review_score, CASE
        WHEN r.order_id IN (SELECT order_id FROM silver_orders WHERE delivered = 1
             AND {days('order_estimated_delivery_date', 'order_delivered_customer_date')} > 0) THEN 'late'
        WHEN r.order_id IN (SELECT order_id FROM silver_orders WHERE delivered = 1
             AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
             THEN 'on_time'
        ELSE 'other' END AS delivery_class
      FROM silver_reviews r)
GROUP BY delivery_class""")

PAYMENT_TYPE_SUMMARY = with_ctes(f"""SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
    CAST(sum({money('payment_value')}) AS DOUBLE) AS total_value, avg(payment_installments) AS mean_installments
FROM silver_payments GROUP BY payment_type""")

_CENTROIDS = """SELECT geolocation_zip_code_prefix, lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0') AS zip,
    count(*) AS points,
    CAST(sum(CAST(geolocation_lat AS DECIMAL(20,9))) AS DOUBLE) / CAST(count(geolocation_lat) AS DOUBLE) AS lat,
    CAST(sum(CAST(geolocation_lng AS DECIMAL(20,9))) AS DOUBLE) / CAST(count(geolocation_lng) AS DOUBLE) AS lng
FROM silver_geolocation GROUP BY geolocation_zip_code_prefix"""
ZIP_CENTROIDS = with_ctes(_CENTROIDS)

CUSTOMER_LOCATIONS = with_ctes("""SELECT c.*, z.lat, z.lng FROM silver_customers c LEFT JOIN (
    SELECT zip, arg_min(lat, geolocation_zip_code_prefix) AS lat, arg_min(lng, geolocation_zip_code_prefix) AS lng
    FROM centroids GROUP BY zip) z ON c.customer_zip_code_prefix = z.zip""", centroids=_CENTROIDS)

# -- allocated spend and preferences -----------------------------------------------------------
_SHARES = f"""SELECT oc.customer_id, e.product_category_name,
    sum((pd.paid_cents * 10000 - (((pd.paid_cents * 10000) % n.n) + n.n) % n.n) // n.n) AS micros
FROM (SELECT i.order_id, p.product_category_name FROM silver_order_items i
      JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM silver_products
            GROUP BY product_id) p ON i.product_id = p.product_id) e
JOIN (SELECT i.order_id, count(*) AS n FROM silver_order_items i
      WHERE i.product_id IN (SELECT product_id FROM silver_products) GROUP BY i.order_id) n ON e.order_id = n.order_id
JOIN (SELECT order_id, sum(CAST({money('payment_value')} * 100 AS BIGINT)) AS paid_cents
      FROM silver_payments GROUP BY order_id) pd ON e.order_id = pd.order_id
JOIN (SELECT DISTINCT order_id, customer_id FROM silver_orders) oc ON e.order_id = oc.order_id
GROUP BY oc.customer_id, e.product_category_name"""

ALLOCATED_CATEGORY_SPEND = with_ctes(
    "SELECT customer_id, product_category_name, micros / 1000000 AS allocated FROM shares", shares=_SHARES)

FAVORITE_CATEGORY = with_ctes("""SELECT customer_id, product_category_name AS favorite_category,
    micros / 1000000 AS allocated FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY micros DESC NULLS LAST,
        product_category_name ASC NULLS LAST) AS rn FROM shares) WHERE rn = 1""", shares=_SHARES)

CATEGORY_TOTALS_ENGLISH = with_ctes("""SELECT s.product_category_name, t.product_category_name_english,
    count(DISTINCT s.customer_id) AS accounts, sum(s.micros) / 1000000 AS allocated
FROM shares s LEFT JOIN (SELECT product_category_name, min(product_category_name_english)
        AS product_category_name_english FROM silver_category_translation GROUP BY product_category_name) t
  ON s.product_category_name = t.product_category_name
GROUP BY s.product_category_name, t.product_category_name_english""", shares=_SHARES)

_PROFILE = f"""SELECT p.customer_unique_id, h.customer_state AS estado_cliente, h.customer_city AS cidade_cliente,
    t.total_pedidos, t.total_gasto, dt.data_primeira_compra, dt.data_ultima_compra,
    CAST({AS_OF} - CAST(dt.data_ultima_compra AS DATE) AS BIGINT) AS dias_desde_ultima_compra,
    dl.avg_delivery_time, f.product_category_name AS categoria_mais_comprada
FROM (SELECT DISTINCT customer_unique_id FROM accounts WHERE customer_id IN (SELECT customer_id FROM buyers)) p
LEFT JOIN (SELECT customer_unique_id, customer_state, customer_city FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.customer_unique_id
            ORDER BY c.customer_state ASC NULLS LAST, c.customer_city ASC NULLS LAST) AS rn
        FROM silver_customers c JOIN (
            SELECT customer_unique_id, customer_id FROM (
                SELECT a.*, row_number() OVER (PARTITION BY a.customer_unique_id
                    ORDER BY l.last_purchase DESC NULLS LAST, a.customer_id ASC) AS rn
                FROM accounts a LEFT JOIN (SELECT customer_id, max(order_purchase_timestamp) AS last_purchase
                                           FROM silver_orders GROUP BY customer_id) l ON a.customer_id = l.customer_id)
            WHERE rn = 1) ha
          ON c.customer_unique_id = ha.customer_unique_id AND c.customer_id = ha.customer_id)
    WHERE rn = 1) h ON p.customer_unique_id = h.customer_unique_id
LEFT JOIN (SELECT po.customer_unique_id, count(pay.order_id) AS total_pedidos,
                  CAST(sum(pay.amount) AS DOUBLE) AS total_gasto
           FROM (SELECT DISTINCT a.customer_unique_id, o.order_id FROM accounts a
                 JOIN silver_orders o ON a.customer_id = o.customer_id) po
           LEFT JOIN (SELECT order_id, sum({money('payment_value')}) AS amount FROM silver_payments
                      GROUP BY order_id) pay ON po.order_id = pay.order_id
           GROUP BY po.customer_unique_id) t ON p.customer_unique_id = t.customer_unique_id
LEFT JOIN (SELECT a.customer_unique_id, min(o.order_purchase_timestamp) AS data_primeira_compra,
                  max(o.order_purchase_timestamp) AS data_ultima_compra
           FROM accounts a JOIN silver_orders o ON a.customer_id = o.customer_id
           GROUP BY a.customer_unique_id) dt ON p.customer_unique_id = dt.customer_unique_id
LEFT JOIN (SELECT customer_unique_id, avg(d) AS avg_delivery_time FROM (
               SELECT DISTINCT a.customer_unique_id, o.order_id,
                   {days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS d
               FROM accounts a JOIN silver_orders o ON a.customer_id = o.customer_id WHERE o.delivered = 1)
           GROUP BY customer_unique_id) dl ON p.customer_unique_id = dl.customer_unique_id
LEFT JOIN (SELECT customer_unique_id, product_category_name FROM (
               SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY micros DESC NULLS LAST,
                   product_category_name ASC NULLS LAST) AS rn
               FROM (SELECT a.customer_unique_id, s.product_category_name, sum(s.micros) AS micros
                     FROM shares s JOIN accounts a ON s.customer_id = a.customer_id
                     GROUP BY a.customer_unique_id, s.product_category_name))
           WHERE rn = 1) f ON p.customer_unique_id = f.customer_unique_id"""
# Accounts with a paid order that holds a known product.
_BUYERS = """SELECT DISTINCT customer_id FROM silver_orders WHERE order_id IN (SELECT order_id FROM silver_payments)
  AND order_id IN (SELECT order_id FROM silver_order_items WHERE product_id IN (SELECT product_id FROM silver_products))"""
_PROFILE_CTES = dict(buyers=_BUYERS, shares=_SHARES,
                     accounts="SELECT DISTINCT customer_unique_id, customer_id FROM silver_customers",
                     profile=_PROFILE)

CUSTOMER_PROFILE = with_ctes("SELECT * FROM profile", **_PROFILE_CTES)

TOP_CUSTOMERS = with_ctes("""SELECT customer_unique_id, total_gasto, categoria_mais_comprada FROM profile
WHERE estado_cliente = 'SP' ORDER BY total_gasto DESC NULLS LAST, customer_unique_id ASC LIMIT 10""",
                          **_PROFILE_CTES)

TOP_CUSTOMERS_BY_STATE = with_ctes("""SELECT estado_cliente, CAST(position AS INTEGER) AS position,
    customer_unique_id, total_gasto, categoria_mais_comprada
FROM (SELECT *, row_number() OVER (PARTITION BY estado_cliente ORDER BY total_gasto DESC NULLS LAST,
        customer_unique_id ASC) AS position FROM profile WHERE estado_cliente IS NOT NULL)
WHERE position <= 10""", **_PROFILE_CTES)

APPROX_CATEGORY_HEAVY_HITTERS = with_ctes("""SELECT product_category_name, CAST(count(*) AS DOUBLE) AS approx_items
FROM silver_order_items i JOIN silver_products p ON i.product_id = p.product_id
GROUP BY product_category_name
HAVING count(*) >= 0.02 * (SELECT count(*) FROM silver_order_items i JOIN silver_products p
                          ON i.product_id = p.product_id)""")

# -- silver tables and stored results --------------------------------------------------
SILVER_TABLES = {name: with_ctes(f"SELECT * FROM {name}") for name in SILVER}

SILVER_LAYER_REFRESH = with_ctes("\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {silver}) AS row_count"
    for silver, raw in RAW_OF_SILVER.items()))

DAILY_ORDER_COUNTS = f"""SELECT CAST({ts('order_purchase_timestamp')} AS DATE) AS purchase_date,
    count(DISTINCT order_id) AS orders FROM shop_orders
WHERE {ts('order_purchase_timestamp')} IS NOT NULL GROUP BY 1"""

BRONZE_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {raw})) AS column_count"
    for raw in RAW_OF_SILVER.values())

# -- sales reports -------------------------------------------------------------------------
MONTHLY_SALES = with_ctes(f"""SELECT m.purchase_month, m.orders, m.paid_orders,
    CAST(coalesce(b.buying_accounts, 0) AS BIGINT) AS buying_accounts,
    CAST(m.revenue AS DOUBLE) AS revenue, CAST(m.revenue AS DOUBLE) / nullif(m.paid_orders, 0) AS avg_order_value
FROM (SELECT purchase_month, count(*) AS orders, count(paid_amount_rows) AS paid_orders, sum(paid_amount) AS revenue
      FROM (SELECT DISTINCT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_id
            FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL) o
      LEFT JOIN (SELECT order_id, sum({money('payment_value')}) AS paid_amount, count(*) AS paid_amount_rows
                 FROM silver_payments GROUP BY order_id) p USING (order_id)
      GROUP BY purchase_month) m
LEFT JOIN (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
                  count(DISTINCT customer_id) AS buying_accounts
           FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL
             AND order_id IN (SELECT order_id FROM silver_payments)
           GROUP BY 1) b USING (purchase_month)""")

SELLER_SCORECARD = with_ctes(f"""SELECT i.seller_id, s.seller_state, i.order_lines, d.orders,
    i.items_revenue, i.freight, d.delivered_orders, d.late_orders,
    d.late_orders / nullif(d.delivered_orders, 0) AS late_share,
    CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, r.mean_review_score
FROM (SELECT seller_id, count(*) AS order_lines, CAST(sum({money('price')}) AS DOUBLE) AS items_revenue,
             CAST(sum({money('freight_value')}) AS DOUBLE) AS freight
      FROM silver_order_items GROUP BY seller_id) i
JOIN (SELECT so.seller_id, count(*) AS orders, count(c.delivery_class) AS delivered_orders,
             count(CASE WHEN c.delivery_class = 'late' THEN 1 END) AS late_orders
      FROM (SELECT DISTINCT seller_id, order_id FROM silver_order_items) so
      LEFT JOIN (SELECT order_id, CASE WHEN max(CASE WHEN
                   {days('order_estimated_delivery_date', 'order_delivered_customer_date')} > 0 THEN 1 ELSE 0 END) = 1
                   THEN 'late' ELSE 'on_time' END AS delivery_class
                 FROM silver_orders WHERE delivered = 1 AND order_delivered_customer_date IS NOT NULL
                   AND order_estimated_delivery_date IS NOT NULL GROUP BY order_id) c USING (order_id)
      GROUP BY so.seller_id) d USING (seller_id)
LEFT JOIN (SELECT so.seller_id, count(*) AS reviews, avg(r.review_score) AS mean_review_score
           FROM (SELECT DISTINCT seller_id, order_id FROM silver_order_items) so
           JOIN (SELECT DISTINCT review_id, order_id, review_score FROM silver_reviews) r USING (order_id)
           GROUP BY so.seller_id) r USING (seller_id)
LEFT JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM silver_sellers GROUP BY seller_id) s
  USING (seller_id)""")

COHORT_RETENTION = with_ctes("""SELECT strftime(f.first_day, '%Y-%m') AS cohort_month, count(*) AS people,
    count(CASE WHEN n.next_day - f.first_day <= 30 THEN 1 END) AS repeat_30d,
    count(CASE WHEN n.next_day - f.first_day <= 90 THEN 1 END) AS repeat_90d,
    count(CASE WHEN n.next_day - f.first_day <= 180 THEN 1 END) AS repeat_180d,
    count(n.next_day) AS repeat_any
FROM (SELECT customer_unique_id, min(day) AS first_day FROM person_days GROUP BY 1) f
LEFT JOIN (SELECT d.customer_unique_id, min(d.day) AS next_day FROM person_days d
           JOIN (SELECT customer_unique_id, min(day) AS first_day FROM person_days GROUP BY 1) f2
             ON d.customer_unique_id = f2.customer_unique_id AND d.day > f2.first_day
           GROUP BY 1) n ON f.customer_unique_id = n.customer_unique_id
GROUP BY 1""", person_days="""SELECT DISTINCT a.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS day
FROM silver_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM silver_customers) a
  ON o.customer_id = a.customer_id WHERE o.order_purchase_timestamp IS NOT NULL""")

LATE_DELIVERY_CAUSES = with_ctes(f"""SELECT order_id, seller_id, days_late, handover_delay,
    CASE WHEN handover_delay IS NULL THEN 'unknown' WHEN handover_delay <= 0 THEN 'carrier'
         WHEN handover_delay >= days_late THEN 'seller' ELSE 'both' END AS cause
FROM (SELECT l.order_id, i.seller_id, l.days_late, {days('i.latest', 'h.taken')} AS handover_delay
      FROM (SELECT order_id, max({days('order_estimated_delivery_date', 'order_delivered_customer_date')}) AS days_late
            FROM silver_orders WHERE delivered = 1 GROUP BY order_id) l
      LEFT JOIN (SELECT order_id, min(order_delivered_carrier_date) AS taken
                 FROM silver_orders WHERE delivered = 1 GROUP BY order_id) h USING (order_id)
      LEFT JOIN (SELECT order_id, seller_id, max(shipping_limit_date) AS latest
                 FROM silver_order_items GROUP BY order_id, seller_id) i USING (order_id)
      WHERE l.days_late >= 1)""")

PRODUCT_RECOMMENDATIONS = with_ctes("""SELECT customer_unique_id, rank, product_id, strength, because_of
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY strength DESC, sold DESC, product_id) AS rank
      FROM (SELECT b.customer_unique_id, p.other AS product_id, max(p.orders) AS strength,
                   min(struct_pack(weakness := -p.orders, product := b.product_id)).product AS because_of
            FROM bought b JOIN pairs p ON b.product_id = p.product_id
            WHERE NOT EXISTS (SELECT 1 FROM bought o
                              WHERE o.customer_unique_id = b.customer_unique_id AND o.product_id = p.other)
            GROUP BY b.customer_unique_id, p.other)
      JOIN (SELECT product_id, count(DISTINCT order_id) AS sold FROM silver_order_items GROUP BY product_id)
        USING (product_id))
WHERE rank <= 10""", bought="""SELECT DISTINCT c.customer_unique_id, i.product_id
FROM silver_customers c JOIN silver_orders o ON c.customer_id = o.customer_id
JOIN silver_order_items i ON i.order_id = o.order_id""", pairs="""SELECT a.product_id, b.product_id AS other,
    count(DISTINCT a.order_id) AS orders
FROM silver_order_items a JOIN silver_order_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id""")
