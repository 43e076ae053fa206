"""Independent SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one standalone query over views named like the input tables
(``landed_events``, ``record_batches`` ...). They restate the rules declaratively -
window-function deduplication, ``round`` on decimals, explicit NaN handling - so
the Spark jobs can be compared with an independent formulation on the same data.
"""

from __future__ import annotations

# Strict ISO 8601 event time: date, 'T', time, optional 1-6 digit fraction, optional zone.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

_PARSED_TS = f"""CASE WHEN regexp_full_match(event_ts, '{_ISO}') THEN
  timezone('UTC', try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN event_ts
                               ELSE event_ts || '+00:00' END AS TIMESTAMPTZ)) END"""

_EVENT_COLS = "event_id, event_type, event_ts, user_id, session_id, product_id, order_id, device_type, country, amount, currency"

_SURVIVOR_ORDER = (
    "ts ASC NULLS LAST, event_type ASC NULLS LAST, user_id ASC NULLS LAST, session_id ASC NULLS LAST, "
    "product_id ASC NULLS LAST, order_id ASC NULLS LAST, device_type ASC NULLS LAST, country ASC NULLS LAST, "
    "amount ASC NULLS LAST, currency ASC NULLS LAST"
)

_DEDUPED = f"""deduped AS (
  SELECT event_id, event_type, ts AS event_ts, user_id, session_id, product_id, order_id, device_type,
         country, amount, currency, copies
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_SURVIVOR_ORDER}) AS rn,
               count(*) OVER (PARTITION BY event_id) AS copies
        FROM (SELECT *, {_PARSED_TS} AS ts FROM landed_events))
  WHERE rn = 1)"""

_STRICT_RULES = """event_type IN ('page_view', 'add_to_cart', 'order_created')
  AND device_type IN ('mobile', 'desktop', 'tablet') AND user_id IS NOT NULL AND event_ts IS NOT NULL
  AND (event_type != 'order_created' OR amount IS NOT NULL) AND (amount IS NULL OR amount > 0)"""

_SILVERS = f"""WITH {_DEDUPED},
basic AS (SELECT {_EVENT_COLS} FROM deduped
          WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
            AND event_type IN ('page_view', 'add_to_cart', 'order_created')),
strict AS (SELECT {_EVENT_COLS} FROM deduped WHERE event_id IS NOT NULL AND coalesce({_STRICT_RULES}, false))"""


def _money_sum(col: str) -> str:
    return (
        f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE "
        f"ELSE round(sum(CASE WHEN NOT isnan({col}) THEN {col}::DECIMAL(38,9) END), 2)::DOUBLE END"
    )


def _money_avg(col: str) -> str:
    # Exact mean of two-decimal amounts: integer cents, half-up (away from zero) division.
    cents = f"sum(CASE WHEN NOT isnan({col}) THEN round({col} * 100)::HUGEINT END)"
    n = f"count({col})"
    return (
        f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE "
        f"WHEN {cents} >= 0 THEN ((2 * {cents} + {n}) // (2 * {n})) / 100.0 "
        f"ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) / 100.0 END"
    )


def _pct(part: str, whole: str) -> str:
    # Half-up rounding of part*100/whole to 2 decimals, on integers.
    return f"((2 * {part} * 10000 + {whole}) // (2 * {whole})) / 100.0"


PARSE_EVENT_TIMES = f"""SELECT event_id, event_type, {_PARSED_TS} AS event_ts, user_id, session_id, product_id,
  order_id, device_type, country, amount, currency, landing_file, landing_date, landed_at FROM landed_events"""

DEDUPE_EVENTS = f"WITH {_DEDUPED} SELECT * FROM deduped"

SILVER_BASIC = f"{_SILVERS} SELECT * FROM basic"

SILVER_STRICT = f"{_SILVERS} SELECT * FROM strict"

USER_CONVERSION = f"""{_SILVERS}
SELECT user_id,
  count(DISTINCT CASE WHEN event_type = 'page_view' THEN event_id END)::BIGINT AS page_views,
  count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN event_id END)::BIGINT AS cart_adds,
  count(DISTINCT CASE WHEN event_type = 'order_created' THEN event_id END)::BIGINT AS orders,
  count(DISTINCT CASE WHEN event_type = 'order_created' THEN event_id END) > 0 AS converted
FROM basic GROUP BY user_id"""

USER_CONVERSION_STRICT = USER_CONVERSION.replace("FROM basic GROUP BY", "FROM strict GROUP BY")

CONVERSION_SUMMARY = f"""{_SILVERS},
users AS (SELECT user_id, bool_or(event_type = 'order_created' AND event_id IS NOT NULL) AS converted
          FROM basic GROUP BY user_id)
SELECT count(*)::BIGINT AS total_users, count(*) FILTER (WHERE converted)::BIGINT AS converted_users,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE converted) * 10000 // count(*)) / 100.0 END AS conversion_pct
FROM users"""

CONVERSION_SUMMARY_STRICT = CONVERSION_SUMMARY.replace("FROM basic GROUP BY", "FROM strict GROUP BY")

REVENUE_BY_COUNTRY = f"""{_SILVERS}
SELECT country, {_money_sum('amount')} AS revenue, count(order_id)::BIGINT AS orders, {_money_avg('amount')} AS avg_basket
FROM basic WHERE event_type = 'order_created' GROUP BY country"""

REVENUE_BY_COUNTRY_STRICT = REVENUE_BY_COUNTRY.replace("FROM basic WHERE", "FROM strict WHERE")

REVENUE_BY_COUNTRY_CURRENCY = f"""{_SILVERS}
SELECT country, currency, {_money_sum('amount')} AS revenue, count(order_id)::BIGINT AS orders,
  {_money_avg('amount')} AS avg_basket
FROM basic WHERE event_type = 'order_created' GROUP BY country, currency"""

DAILY_REVENUE_BY_COUNTRY = f"""{_SILVERS}
SELECT CAST(event_ts AS DATE) AS event_date, country, {_money_sum('amount')} AS revenue,
  count(order_id)::BIGINT AS orders, {_money_avg('amount')} AS avg_basket
FROM basic WHERE event_type = 'order_created' GROUP BY 1, 2"""

CART_ADDS_BY_PRODUCT = f"""{_SILVERS}
SELECT product_id, count(*)::BIGINT AS cart_adds FROM basic WHERE event_type = 'add_to_cart' GROUP BY product_id"""

CART_ADDS_BY_PRODUCT_STRICT = CART_ADDS_BY_PRODUCT.replace("FROM basic WHERE", "FROM strict WHERE")

TOP_PRODUCTS = f"""{_SILVERS},
c AS (SELECT product_id, count(*)::BIGINT AS cart_adds FROM basic WHERE event_type = 'add_to_cart' GROUP BY product_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY cart_adds DESC, product_id ASC NULLS LAST)::INTEGER AS rank,
                      product_id, cart_adds FROM c) WHERE rank <= 10"""

TOP_PRODUCTS_STRICT = TOP_PRODUCTS.replace("FROM basic WHERE", "FROM strict WHERE")

DEVICE_SHARE = f"""{_SILVERS},
c AS (SELECT device_type, count(*)::BIGINT AS events FROM basic GROUP BY device_type)
SELECT device_type, events, {_pct('events', '(SELECT sum(events) FROM c)')} AS share_pct FROM c"""

DEVICE_SHARE_STRICT = DEVICE_SHARE.replace("FROM basic GROUP BY", "FROM strict GROUP BY")

DEVICE_SHARE_BY_COUNTRY = f"""{_SILVERS},
c AS (SELECT country, device_type, count(*)::BIGINT AS events FROM basic GROUP BY country, device_type)
SELECT country, device_type, events,
  {_pct('events', 'sum(events) OVER (PARTITION BY country)')} AS share_pct FROM c"""

TOP_PRODUCTS_BY_COUNTRY = f"""{_SILVERS},
c AS (SELECT country, product_id, count(*)::BIGINT AS cart_adds FROM basic
      WHERE event_type = 'add_to_cart' GROUP BY country, product_id)
SELECT country, rank, product_id, cart_adds FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY cart_adds DESC, product_id ASC NULLS LAST)::INTEGER AS rank
  FROM c) WHERE rank <= 3"""

DAILY_CONVERSION = f"""{_SILVERS},
d AS (SELECT CAST(event_ts AS DATE) AS event_date, user_id,
             bool_or(event_type = 'order_created' AND event_id IS NOT NULL) AS ordered
      FROM basic GROUP BY 1, 2)
SELECT event_date, count(*)::BIGINT AS active_users, count(*) FILTER (WHERE ordered)::BIGINT AS converted_users,
  (count(*) FILTER (WHERE ordered) * 10000 // count(*)) / 100.0 AS conversion_pct
FROM d GROUP BY event_date"""

REPEATED_ORDER_IDS = f"""{_SILVERS}
SELECT order_id, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
  {_money_sum('amount')} AS total_amount
FROM basic WHERE event_type = 'order_created' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2"""

BASIC_VS_STRICT_DIFF = f"""{_SILVERS}
SELECT b.event_id, b.event_type, b.device_type, b.amount,
  list_sort(list_filter([
    CASE WHEN NOT coalesce(b.event_id IS NOT NULL, false) THEN 'non_null_event_id' END,
    CASE WHEN NOT coalesce(b.event_type IN ('page_view', 'add_to_cart', 'order_created'), false) THEN 'valid_event_type' END,
    CASE WHEN NOT coalesce(b.device_type IN ('mobile', 'desktop', 'tablet'), false) THEN 'valid_device_type' END,
    CASE WHEN NOT coalesce(b.user_id IS NOT NULL, false) THEN 'non_null_user_id' END,
    CASE WHEN NOT coalesce(b.event_ts IS NOT NULL, false) THEN 'non_null_timestamp' END,
    CASE WHEN NOT coalesce(b.event_type != 'order_created' OR b.amount IS NOT NULL, false) THEN 'order_has_amount' END,
    CASE WHEN NOT coalesce(b.amount IS NULL OR b.amount > 0, false) THEN 'positive_amount' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM basic b WHERE b.event_id IS NULL OR b.event_id NOT IN (SELECT event_id FROM strict)"""

RULE_FAILURE_REPORT = f"""WITH p AS (SELECT *, {_PARSED_TS} AS ts FROM landed_events),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_SURVIVOR_ORDER}) AS rn
                     FROM p WHERE event_id IS NOT NULL) WHERE rn = 1)
SELECT 'non_null_event_id' AS rule_name, 'bronze' AS layer,
       count(*) FILTER (WHERE event_id IS NOT NULL)::BIGINT AS passed,
       count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failed FROM p
UNION ALL SELECT r, 'silver', count(*) FILTER (WHERE ok)::BIGINT, count(*) FILTER (WHERE NOT ok)::BIGINT FROM (
  SELECT unnest(['valid_event_type', 'valid_device_type', 'non_null_user_id', 'non_null_timestamp',
                 'order_has_amount', 'positive_amount']) AS r,
         unnest([coalesce(event_type IN ('page_view', 'add_to_cart', 'order_created'), false),
                 coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false),
                 user_id IS NOT NULL, ts IS NOT NULL,
                 coalesce(event_type != 'order_created' OR amount IS NOT NULL, false),
                 coalesce(amount IS NULL OR amount > 0, false)]) AS ok
  FROM s) GROUP BY r"""

DUPLICATE_EVENT_REPORT = """SELECT event_id, count(*)::BIGINT AS copies,
  count(DISTINCT (event_type, event_ts, user_id, session_id, product_id, order_id, device_type, country,
                  amount, currency))::BIGINT AS versions,
  count(DISTINCT landing_file)::BIGINT AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

EARLIEST_EVENTS_PREVIEW = """SELECT row_number() OVER (ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST,
    event_type ASC NULLS LAST, user_id ASC NULLS LAST, session_id ASC NULLS LAST, product_id ASC NULLS LAST,
    order_id ASC NULLS LAST, device_type ASC NULLS LAST, country ASC NULLS LAST, amount ASC NULLS LAST,
    currency ASC NULLS LAST, landing_file ASC NULLS LAST, landing_date ASC NULLS LAST, landed_at ASC NULLS LAST
  )::INTEGER AS rank, *
FROM landed_events ORDER BY rank LIMIT 10"""

LANDING_LAG_BY_DATE = f"""WITH p AS (SELECT landing_date, landed_at, {_PARSED_TS} AS ts FROM landed_events),
l AS (SELECT *, epoch_us(landed_at) - epoch_us(ts) AS lag FROM p)
SELECT landing_date, count(*)::BIGINT AS events, count(ts)::BIGINT AS parsed,
  count(*) FILTER (WHERE lag > 24 * 3600000000)::BIGINT AS late,
  count(*) FILTER (WHERE lag < 0)::BIGINT AS ahead,
  CASE WHEN max(lag) >= 0 THEN (2 * max(lag) * 100 + 3600000000) // 7200000000 / 100.0
       ELSE -((2 * (-max(lag)) * 100 + 3600000000) // 7200000000) / 100.0 END AS max_lag_hours
FROM l GROUP BY landing_date"""

TOP_USERS_BY_EVENTS = f"""WITH c AS (SELECT user_id, count(*)::BIGINT AS events FROM landed_events GROUP BY user_id),
t AS (SELECT count(*) AS total FROM landed_events)
SELECT * FROM (SELECT row_number() OVER (ORDER BY events DESC, user_id ASC)::INTEGER AS rank, user_id, events,
  {_pct('events', '(SELECT total FROM t)')} AS share_pct FROM c WHERE user_id IS NOT NULL) WHERE rank <= 20"""

LANDING_FILE_STATS = f"""WITH p AS (SELECT *, {_PARSED_TS} AS ts FROM landed_events)
SELECT landing_file, min(landing_date) AS landing_date, min(landed_at) AS landed_at, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS missing_ids, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS unparsed,
  min(ts) AS first_event_ts, max(ts) AS last_event_ts
FROM p GROUP BY landing_file"""

LAYER_STATS = f"""{_SILVERS}
SELECT 'Bronze' AS layer, 'bronze.events' AS table_name, count(*)::BIGINT AS row_count,
  max({_PARSED_TS}) AS last_event_ts FROM landed_events
UNION ALL SELECT 'Silver', 'silver.events', count(*)::BIGINT, max(event_ts) FROM basic"""

FRESHNESS_STATUS = f"""WITH s AS ({LAYER_STATS}),
c AS (SELECT unnest([TIMESTAMP '2026-06-10 00:00:00', TIMESTAMP '2026-06-28 00:00:00',
                     TIMESTAMP '2026-07-20 00:00:00']) AS checked_at),
h AS (SELECT s.*, c.checked_at,
        floor(epoch_us(c.checked_at) / 1000000)::BIGINT - floor(epoch_us(s.last_event_ts) / 1000000)::BIGINT AS secs
      FROM s, c)
SELECT layer, table_name, row_count, last_event_ts, checked_at,
  CASE WHEN secs >= 0 THEN ((2 * secs * 100 + 3600) // 7200) / 100.0
       ELSE -((2 * (-secs) * 100 + 3600) // 7200) / 100.0 END AS hours_since_last_event,
  CASE WHEN secs IS NULL THEN 'STALE'
       WHEN (CASE WHEN secs >= 0 THEN ((2 * secs * 100 + 3600) // 7200) / 100.0
                  ELSE -((2 * (-secs) * 100 + 3600) // 7200) / 100.0 END) <= 336 THEN 'OK'
       WHEN (CASE WHEN secs >= 0 THEN ((2 * secs * 100 + 3600) // 7200) / 100.0
                  ELSE -((2 * (-secs) * 100 + 3600) // 7200) / 100.0 END) <= 720 THEN 'WARNING'
       ELSE 'STALE' END AS status
FROM h"""

RECORD_DELIVERY_DEDUPE = """WITH r AS (SELECT batch_id, shard_id, invoked_at, unnest(records) AS rec FROM record_batches)
SELECT shard_id, rec.sequence_number AS sequence_number, arg_min(batch_id, (invoked_at, batch_id)) AS first_batch_id,
  count(*)::BIGINT AS deliveries
FROM r GROUP BY shard_id, rec.sequence_number"""

DELIVERY_LATENCY_BY_SHARD = """WITH r AS (SELECT batch_id, shard_id, invoked_at, unnest(records) AS rec FROM record_batches)
SELECT shard_id, count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS records,
  avg((epoch_us(invoked_at) - epoch_us(rec.arrival_ts)) / 1000000.0) AS avg_latency_s,
  max((epoch_us(invoked_at) - epoch_us(rec.arrival_ts)) / 1000000.0) AS max_latency_s
FROM r GROUP BY shard_id"""


REPEAT_PURCHASE_RATE = f"""{_SILVERS},
b AS (SELECT country, user_id, count(DISTINCT CAST(event_ts AS DATE)) AS days FROM basic
      WHERE event_type = 'order_created' AND event_id IS NOT NULL GROUP BY country, user_id)
SELECT country, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE days >= 2)::BIGINT AS repeat_buyers,
  {_pct('count(*) FILTER (WHERE days >= 2)', 'count(*)')} AS repeat_pct
FROM b GROUP BY country"""

SESSION_FUNNEL = f"""{_SILVERS},
s AS (SELECT device_type, session_id, bool_or(event_type = 'page_view')::INT AS v,
             bool_or(event_type = 'add_to_cart')::INT AS c, bool_or(event_type = 'order_created')::INT AS o
      FROM basic WHERE session_id IS NOT NULL GROUP BY device_type, session_id)
SELECT device_type, count(*)::BIGINT AS sessions, sum(v)::BIGINT AS viewed, sum(c)::BIGINT AS carted,
  sum(o)::BIGINT AS ordered, {_pct('sum(c)', 'count(*)')} AS cart_pct, {_pct('sum(o)', 'count(*)')} AS order_pct
FROM s GROUP BY device_type"""


def _headline(layer: str) -> str:
    return f"""{_SILVERS},
u AS (SELECT user_id, bool_or(event_type = 'order_created' AND event_id IS NOT NULL) AS converted
      FROM {layer} GROUP BY user_id),
s AS (SELECT count(*)::BIGINT AS total_users, count(*) FILTER (WHERE converted)::BIGINT AS converted_users FROM u),
p AS (SELECT product_id, count(*)::BIGINT AS cart_adds FROM {layer} WHERE event_type = 'add_to_cart'
      GROUP BY product_id ORDER BY cart_adds DESC, product_id ASC NULLS LAST LIMIT 1),
c AS (SELECT country, {_money_sum('amount')} AS revenue FROM {layer} WHERE event_type = 'order_created'
      GROUP BY country),
t AS (SELECT * FROM c ORDER BY (revenue IS NULL OR isnan(revenue)), revenue DESC, country ASC NULLS LAST LIMIT 1)
SELECT s.total_users,
  CASE WHEN s.total_users > 0 THEN {_pct('s.converted_users', 's.total_users')} END AS conversion_pct,
  (SELECT product_id FROM p) AS top_product, (SELECT cart_adds FROM p) AS top_product_cart_adds,
  (SELECT country FROM t) AS top_country, (SELECT revenue FROM t) AS top_country_revenue
FROM s"""


HEADLINE_KPIS = _headline("basic")
HEADLINE_KPIS_STRICT = _headline("strict")

APPLY_QUALITY_RULES = f"""SELECT event_id, event_type, {_PARSED_TS} AS event_ts, user_id, session_id, product_id,
  order_id, device_type, country, amount, currency, landing_file, landing_date, landed_at
FROM landed_events
WHERE coalesce(event_type IN ('page_view', 'add_to_cart', 'order_created'), false)
  AND coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false) AND user_id IS NOT NULL
  AND {_PARSED_TS} IS NOT NULL
  AND coalesce(event_type != 'order_created' OR amount IS NOT NULL, false)
  AND coalesce(amount IS NULL OR amount > 0, false)"""


ARRIVAL_VOLUME_CHECK = """WITH days AS (SELECT landed_at::DATE AS d, count(*) AS n FROM landed_events WHERE landed_at IS NOT NULL GROUP BY 1),
calendar AS (SELECT unnest(generate_series((SELECT min(d) FROM days), (SELECT max(d) FROM days), INTERVAL 1 DAY))::DATE AS d),
filled AS (SELECT c.d, coalesce(n, 0) AS n FROM calendar c LEFT JOIN days USING (d)),
based AS (SELECT a.d, a.n, (SELECT sum(b.n) FROM filled b WHERE b.d BETWEEN a.d - 7 AND a.d - 1) AS week,
  a.d - 7 >= (SELECT min(d) FROM filled) AS full_week FROM filled a)
SELECT d AS arrival_date, n::BIGINT AS events,
  CASE WHEN full_week THEN ((week * 200 + 7) // 14) / 100.0 END AS baseline,
  CASE WHEN NOT full_week THEN NULL WHEN n < week / 7.0 / 2 THEN 'LOW' WHEN n > week / 7.0 * 2 THEN 'HIGH' ELSE 'OK' END AS status
FROM based"""

LATE_ARRIVAL_IMPACT = f"""{_SILVERS},
arrived AS (SELECT event_id, event_type, {_PARSED_TS} AS event_ts, user_id, session_id, product_id, order_id, device_type,
  country, amount, currency, min(landing_date)::DATE AS landed FROM landed_events GROUP BY ALL),
rows AS (SELECT b.event_ts::DATE AS event_date, CASE WHEN b.event_type = 'order_created' THEN b.amount END AS amount,
    a.landed > b.event_ts::DATE AS late
  FROM basic b JOIN arrived a ON {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _EVENT_COLS.split(", "))})
SELECT event_date, count(*)::BIGINT AS silver_rows, (count(*) FILTER (WHERE late))::BIGINT AS late_rows,
  {_money_sum('amount')} AS revenue, {_money_sum('(CASE WHEN late THEN amount END)')} AS late_revenue
FROM rows GROUP BY event_date"""

USER_VISITS = f"""{_SILVERS},
marked AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM basic WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
  count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
  count(*) FILTER (WHERE event_type = 'order_created') AS orders
FROM numbered GROUP BY user_id, visit"""

WEEKLY_RETENTION = f"""{_SILVERS},
active AS (SELECT user_id, date_trunc('week', event_ts)::DATE AS week FROM basic GROUP BY ALL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users,
  {_pct('count(*)', 'any_value(users)')} AS retention_pct
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

OPEN_CARTS = f"""{_SILVERS}
SELECT user_id, product_id, count(*) AS cart_adds, min(event_ts) AS first_added_at, max(event_ts) AS last_added_at
FROM basic c WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM basic o WHERE o.event_type = 'order_created' AND o.user_id = c.user_id AND o.product_id = c.product_id
    AND o.event_ts >= c.event_ts)
GROUP BY user_id, product_id"""

PRODUCTS_CARTED_TOGETHER = f"""{_SILVERS},
added AS (SELECT DISTINCT user_id, product_id FROM basic WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM added GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS users,
  count(*) * (SELECT count(DISTINCT user_id) FROM added)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM added a JOIN added b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN per_product x ON x.product_id = a.product_id JOIN per_product y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""


ORDER_ATTRIBUTION = f"""{_SILVERS}, views AS (
  SELECT user_id, product_id, event_ts, min(event_id) AS event_id FROM basic
  WHERE event_type = 'page_view' AND product_id IS NOT NULL GROUP BY ALL)
SELECT o.event_id AS order_event_id, o.user_id, o.product_id, o.event_ts AS ordered_at, v.event_id AS view_event_id,
       v.event_ts AS viewed_at, (epoch_us(o.event_ts) - epoch_us(v.event_ts)) // 1000000 AS seconds_to_order
FROM basic o LEFT JOIN views v
  ON v.user_id = o.user_id AND v.product_id = o.product_id AND v.event_ts < o.event_ts
WHERE o.event_type = 'order_created'
QUALIFY row_number() OVER (PARTITION BY o.event_id ORDER BY v.event_ts DESC NULLS LAST) = 1"""

CUSTOMER_VALUE_SCORES = f"""{_SILVERS}, customers AS (
  SELECT user_id, max(event_ts::DATE) AS last_order_date, count(*) AS orders, {_money_sum("amount")} AS revenue
  FROM basic WHERE event_type = 'order_created' GROUP BY user_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers"""

BRONZE_ROW_FATES = f"""SELECT landing_file,
  CASE WHEN rn > 1 THEN 'duplicate' WHEN ts IS NULL THEN 'bad_time' WHEN user_id IS NULL THEN 'no_user'
       WHEN event_type IN ('page_view', 'add_to_cart', 'order_created') THEN 'kept' ELSE 'unknown_type' END AS fate,
  count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_SURVIVOR_ORDER}, landed_at, landing_file) AS rn
      FROM (SELECT *, {_PARSED_TS} AS ts FROM landed_events))
GROUP BY ALL"""


def all_sql() -> dict[str, str]:
    """The SQL statement of each job, by job name."""
    return {
        "parse_event_times": PARSE_EVENT_TIMES,
        "dedupe_events": DEDUPE_EVENTS,
        "silver_basic": SILVER_BASIC,
        "silver_strict": SILVER_STRICT,
        "user_conversion": USER_CONVERSION,
        "user_conversion_strict": USER_CONVERSION_STRICT,
        "conversion_summary": CONVERSION_SUMMARY,
        "conversion_summary_strict": CONVERSION_SUMMARY_STRICT,
        "revenue_by_country": REVENUE_BY_COUNTRY,
        "revenue_by_country_strict": REVENUE_BY_COUNTRY_STRICT,
        "revenue_by_country_currency": REVENUE_BY_COUNTRY_CURRENCY,
        "daily_revenue_by_country": DAILY_REVENUE_BY_COUNTRY,
        "cart_adds_by_product": CART_ADDS_BY_PRODUCT,
        "cart_adds_by_product_strict": CART_ADDS_BY_PRODUCT_STRICT,
        "top_products": TOP_PRODUCTS,
        "top_products_strict": TOP_PRODUCTS_STRICT,
        "device_share": DEVICE_SHARE,
        "device_share_strict": DEVICE_SHARE_STRICT,
        "device_share_by_country": DEVICE_SHARE_BY_COUNTRY,
        "top_products_by_country": TOP_PRODUCTS_BY_COUNTRY,
        "daily_conversion": DAILY_CONVERSION,
        "repeated_order_ids": REPEATED_ORDER_IDS,
        "basic_vs_strict_diff": BASIC_VS_STRICT_DIFF,
        "rule_failure_report": RULE_FAILURE_REPORT,
        "duplicate_event_report": DUPLICATE_EVENT_REPORT,
        "earliest_events_preview": EARLIEST_EVENTS_PREVIEW,
        "landing_lag_by_date": LANDING_LAG_BY_DATE,
        "top_users_by_events": TOP_USERS_BY_EVENTS,
        "landing_file_stats": LANDING_FILE_STATS,
        "layer_stats": LAYER_STATS,
        "freshness_status": FRESHNESS_STATUS,
        "record_delivery_dedupe": RECORD_DELIVERY_DEDUPE,
        "delivery_latency_by_shard": DELIVERY_LATENCY_BY_SHARD,
        "headline_kpis": HEADLINE_KPIS,
        "headline_kpis_strict": HEADLINE_KPIS_STRICT,
        "apply_quality_rules": APPLY_QUALITY_RULES,
        "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
        "session_funnel": SESSION_FUNNEL,
        "arrival_volume_check": ARRIVAL_VOLUME_CHECK,
        "late_arrival_impact": LATE_ARRIVAL_IMPACT,
        "user_visits": USER_VISITS,
        "weekly_retention": WEEKLY_RETENTION,
        "open_carts": OPEN_CARTS,
        "products_carted_together": PRODUCTS_CARTED_TOGETHER,
        "order_attribution": ORDER_ATTRIBUTION,
        "customer_value_scores": CUSTOMER_VALUE_SCORES,
        "bronze_row_fates": BRONZE_ROW_FATES,
    }
