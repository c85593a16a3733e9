"""Reference SQL (DuckDB dialect) for the read-only queries of
:mod:`touchcredit.plans.queries`.

Each constant states in plain SQL what one query returns, over views named
like the raw tables. The tests run both and compare. The SQL is written the
straightforward way (windows per order, full fan-outs) and is meant for small
test data only; the Spark code is what runs at scale.
"""

from __future__ import annotations

_TS_SESSION = (
    "CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?') "
    "THEN try_strptime(event_date || ' ' || CASE WHEN length(event_time) = 5 THEN event_time || ':00' "
    "ELSE substr(event_time, 1, 8) END, '%Y-%m-%d %H:%M:%S') END"
)
_TS_ORDER = _TS_SESSION.replace("event_date", "conv_date").replace("event_time", "conv_time")

# Conformed tables: drop NULL rows, count identical rows once, drop keys with differing rows.
CONFORMED = f"""
WITH
s_clean AS (
  SELECT DISTINCT session_id, user_id, event_date, event_time, channel_name,
         holder_engagement, closer_engagement, impression_interaction
  FROM session_sources
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_date IS NOT NULL
    AND event_time IS NOT NULL AND channel_name IS NOT NULL AND holder_engagement IS NOT NULL
    AND closer_engagement IS NOT NULL AND impression_interaction IS NOT NULL),
s_var AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS variants FROM s_clean),
s AS (SELECT * EXCLUDE (variants) FROM s_var WHERE variants = 1),
c_clean AS (
  SELECT DISTINCT conv_id, user_id, conv_date, conv_time, revenue FROM conversions
  WHERE conv_id IS NOT NULL AND user_id IS NOT NULL AND conv_date IS NOT NULL
    AND conv_time IS NOT NULL AND revenue IS NOT NULL),
c_var AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS variants FROM c_clean),
c AS (SELECT * EXCLUDE (variants) FROM c_var WHERE variants = 1),
k_clean AS (SELECT DISTINCT session_id, cost FROM session_costs WHERE session_id IS NOT NULL),
k_var AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS variants FROM k_clean),
k AS (SELECT * EXCLUDE (variants) FROM k_var WHERE variants = 1),
cr_clean AS (
  SELECT DISTINCT conv_id, session_id, ihc FROM attribution_customer_journey
  WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL),
cr_var AS (SELECT *, count(*) OVER (PARTITION BY conv_id, session_id) AS variants FROM cr_clean),
cr AS (SELECT * EXCLUDE (variants) FROM cr_var WHERE variants = 1),
st AS (SELECT *, {_TS_SESSION} AS session_datetime FROM s),
ct AS (SELECT *, {_TS_ORDER} AS conv_datetime FROM c),
j AS (
  SELECT ct.conv_id, ct.user_id, ct.conv_date, ct.conv_time, ct.revenue, st.session_id,
         st.channel_name, st.event_date, st.event_time, st.holder_engagement,
         st.closer_engagement, st.impression_interaction, k.cost, st.session_datetime,
         ct.conv_datetime,
         date_diff('second', st.session_datetime, ct.conv_datetime) / 3600.0 AS time_to_conv
  FROM ct JOIN st ON ct.user_id = st.user_id AND st.session_datetime <= ct.conv_datetime
  LEFT JOIN k ON k.session_id = st.session_id
  WHERE ct.conv_datetime IS NOT NULL AND st.session_datetime IS NOT NULL),
pos AS (
  SELECT *,
    row_number() OVER (PARTITION BY conv_id ORDER BY event_date, event_time, session_id) AS i,
    count(*) OVER (PARTITION BY conv_id) AS n,
    row_number() OVER (ORDER BY conv_id, event_date, event_time, session_id) AS g
  FROM j),
att AS (
  SELECT s.session_id, s.channel_name, s.event_date, k.cost, cr.conv_id, cr.ihc, c.revenue
  FROM s LEFT JOIN k ON k.session_id = s.session_id
  LEFT JOIN cr ON cr.session_id = s.session_id
  LEFT JOIN c ON c.conv_id = cr.conv_id),
report AS (
  SELECT channel_name, event_date AS date, sum(coalesce(cost, 0)) AS cost,
         sum(coalesce(ihc, 0)) AS ihc, sum(coalesce(ihc * revenue, 0)) AS ihc_revenue
  FROM att GROUP BY channel_name, event_date)
"""

# The built-in model, written with per-order windows.
MODEL = CONFORMED + """,
w0 AS (SELECT *, CASE WHEN impression_interaction = 1 THEN 0.5 ELSE 1.0 END AS w FROM pos),
w1 AS (
  SELECT *, sum(w / i) OVER o AS ti, max(holder_engagement) OVER o AS mh,
    sum(w * holder_engagement) OVER o AS th, sum(w) OVER o AS tw,
    max(closer_engagement) OVER o AS mc, sum(w * closer_engagement) OVER o AS tc,
    sum(CASE WHEN i = n THEN w ELSE 0 END) OVER o AS tl
  FROM w0 WINDOW o AS (PARTITION BY conv_id)),
shares AS (
  SELECT *, (w / i) / ti AS initializer_share,
    CASE WHEN mh > 0 THEN w * holder_engagement / th ELSE w / tw END AS holder_share,
    CASE WHEN mc > 0 THEN w * closer_engagement / tc WHEN i = n THEN w / tl ELSE 0 END AS closer_share
  FROM w1),
d AS (
  SELECT *, coalesce(channel_name IN ('Direct', 'Email_Newsletter'), false) AS d_ih,
            coalesce(channel_name = 'SEO - Brand', false) AS d_c FROM shares),
e AS (
  SELECT *, NOT d_ih AND round(initializer_share, 9) > 0 AS e_i,
            NOT d_ih AND round(holder_share, 9) > 0 AS e_h,
            NOT d_c AND round(closer_share, 9) > 0.1 AS e_c FROM d),
r AS (
  SELECT *,
    coalesce(sum(e_i::INT) OVER (PARTITION BY conv_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r_i,
    sum(e_h::INT) OVER (PARTITION BY conv_id) AS r_h,
    coalesce(sum(e_c::INT) OVER (PARTITION BY conv_id ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS r_c
  FROM e),
gi AS (
  SELECT *,
    CASE WHEN d_ih AND r_i > 0 THEN initializer_share / r_i ELSE 0 END AS g_i,
    CASE WHEN d_ih AND r_h > 0 THEN holder_share / r_h ELSE 0 END AS g_h,
    CASE WHEN d_c AND r_c > 0 THEN closer_share / r_c ELSE 0 END AS g_c
  FROM r),
rc AS (
  SELECT *,
    coalesce(sum(g_i) OVER (PARTITION BY conv_id ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS in_i,
    sum(g_h) OVER (PARTITION BY conv_id) AS in_h,
    coalesce(sum(g_c) OVER (PARTITION BY conv_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS in_c
  FROM gi),
m0 AS (
  SELECT conv_id, session_id, channel_name, event_date,
    CASE WHEN d_ih AND r_i > 0 THEN 0.0 WHEN e_i THEN initializer_share + in_i ELSE initializer_share END AS initializer_share,
    CASE WHEN d_ih AND r_h > 0 THEN 0.0 WHEN e_h THEN holder_share + in_h ELSE holder_share END AS holder_share,
    CASE WHEN d_c AND r_c > 0 THEN 0.0 WHEN e_c THEN closer_share + in_c ELSE closer_share END AS closer_share
  FROM rc),
m AS (SELECT *, (initializer_share + holder_share + closer_share) / 3 AS ihc FROM m0)
"""

# Archived responses: one row per response id, parsed.
RESPONSES = """
WITH
r1 AS (SELECT DISTINCT ON (response_id) * FROM scorer_responses ORDER BY response_id),
rp AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
         AND json_type(body::JSON, '$.statusCode') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(body::JSON, '$.statusCode') AS INTEGER) END AS code
  FROM r1),
rr AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_response'
                 WHEN code IS NULL THEN 'malformed'
                 WHEN code <> 200 THEN 'bad_status' END AS reason
  FROM rp),
ok AS (
  SELECT *, CASE WHEN json_type(body::JSON, '$.value') = 'ARRAY'
                 THEN json_array_length(body::JSON, '$.value') ELSE 0 END AS entries
  FROM rr WHERE reason IS NULL),
flat AS (
  SELECT response_id, received_at, p + 1 AS position,
    json_extract_string(body::JSON, '$.value[' || p || '].conversion_id') AS conv_id,
    json_extract_string(body::JSON, '$.value[' || p || '].session_id') AS session_id,
    TRY_CAST(json_extract(body::JSON, '$.value[' || p || '].ihc') AS DOUBLE) AS ihc
  FROM (SELECT *, unnest(range(entries::BIGINT)) AS p FROM ok))
"""

CONFORM_SESSION_SOURCES = CONFORMED + "SELECT * FROM s"
CONFORM_CONVERSIONS = CONFORMED + "SELECT * FROM c"
CONFORM_SESSION_COSTS = CONFORMED + "SELECT * FROM k"
CONFORM_STORED_CREDIT = CONFORMED + "SELECT * FROM cr"

SESSION_QUARANTINE = CONFORMED + """
SELECT DISTINCT *, 'null_column' AS reason FROM session_sources
WHERE session_id IS NULL OR user_id IS NULL OR event_date IS NULL OR event_time IS NULL
   OR channel_name IS NULL OR holder_engagement IS NULL OR closer_engagement IS NULL
   OR impression_interaction IS NULL
UNION ALL SELECT * EXCLUDE (variants), 'conflicting_key' FROM s_var WHERE variants > 1"""

CONVERSION_QUARANTINE = CONFORMED + """
SELECT DISTINCT *, 'null_column' AS reason FROM conversions
WHERE conv_id IS NULL OR user_id IS NULL OR conv_date IS NULL OR conv_time IS NULL OR revenue IS NULL
UNION ALL SELECT * EXCLUDE (variants), 'conflicting_key' FROM c_var WHERE variants > 1"""

COST_QUARANTINE = CONFORMED + """
SELECT DISTINCT *, 'null_column' AS reason FROM session_costs WHERE session_id IS NULL
UNION ALL SELECT * EXCLUDE (variants), 'conflicting_key' FROM k_var WHERE variants > 1"""

CREDIT_QUARANTINE = CONFORMED + """
SELECT DISTINCT *, 'null_column' AS reason FROM attribution_customer_journey
WHERE conv_id IS NULL OR session_id IS NULL OR ihc IS NULL
UNION ALL SELECT * EXCLUDE (variants), 'conflicting_key' FROM cr_var WHERE variants > 1"""

COMPOSE_TIMESTAMPS = CONFORMED + """
SELECT 'session' AS kind, session_id AS id, session_datetime AS ts FROM st
UNION ALL SELECT 'conversion', conv_id, conv_datetime FROM ct"""

BUILD_JOURNEYS = CONFORMED + "SELECT * FROM j"

BUILD_JOURNEYS_IN_RANGE = CONFORMED + """
SELECT conv_id, session_id, conv_date, event_date, time_to_conv FROM j
WHERE conv_date BETWEEN '2026-12-01' AND '2026-12-07' AND try_strptime(conv_date, '%Y-%m-%d') IS NOT NULL"""

FILTER_CONVERSION_DATES = CONFORMED + """
SELECT * FROM c WHERE conv_date BETWEEN '2026-12-01' AND '2026-12-07'
  AND regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(conv_date, '%Y-%m-%d') IS NOT NULL"""

ATTACH_SESSION_COST = CONFORMED + """
SELECT s.session_id, s.channel_name, s.event_date, k.cost FROM s LEFT JOIN k ON k.session_id = s.session_id"""

CONVERSION_REVENUE = CONFORMED + "SELECT DISTINCT conv_id, revenue FROM j"

JOURNEY_STATS = CONFORMED + """
SELECT count(DISTINCT conv_id) AS total_conversions, count(*) AS total_sessions,
  count(DISTINCT user_id) AS unique_users,
  count(*)::DOUBLE / nullif(count(DISTINCT conv_id), 0) AS avg_sessions_per_journey,
  list_sort(list_distinct(list(channel_name))) AS channels,
  min(event_date) || ' to ' || max(event_date) AS date_range,
  (SELECT sum(revenue) FROM (SELECT DISTINCT conv_id, revenue FROM j)) AS total_revenue,
  (SELECT avg(revenue) FROM (SELECT DISTINCT conv_id, revenue FROM j)) AS avg_revenue_per_conversion
FROM j"""

ORDER_JOURNEYS = CONFORMED + "SELECT conv_id, session_id, g AS position FROM pos"

FLAG_CONVERTING_SESSION = CONFORMED + """
SELECT conv_id, session_id, (i = n)::INTEGER AS conversion FROM pos"""

FORMAT_TOUCHPOINTS = CONFORMED + """
SELECT conv_id AS conversion_id, session_id, event_date || ' ' || event_time AS timestamp,
  channel_name AS channel_label, holder_engagement, closer_engagement,
  (i = n)::INTEGER AS conversion, impression_interaction FROM pos"""

ASSIGN_BATCHES = CONFORMED + """
SELECT conv_id AS conversion_id, session_id, ((g - 1) // 200 + 1)::INTEGER AS batch_id FROM pos"""

BATCH_SPLIT_AUDIT = CONFORMED + """
SELECT conv_id, min((g - 1) // 200 + 1)::INTEGER AS first_batch,
  max((g - 1) // 200 + 1)::INTEGER AS last_batch, count(*) AS sessions
FROM pos GROUP BY conv_id HAVING min((g - 1) // 200) <> max((g - 1) // 200)"""

CONVERSIONS_WITHOUT_JOURNEY = CONFORMED + """
SELECT ct.conv_id, ct.user_id,
  CASE WHEN ct.conv_datetime IS NULL THEN 'invalid_timestamp'
       WHEN NOT EXISTS (SELECT 1 FROM st WHERE st.user_id = ct.user_id) THEN 'no_sessions'
       WHEN NOT EXISTS (SELECT 1 FROM st WHERE st.user_id = ct.user_id AND st.session_datetime IS NOT NULL)
         THEN 'no_valid_sessions'
       ELSE 'all_later' END AS reason
FROM ct WHERE ct.conv_id NOT IN (SELECT conv_id FROM j)"""

JOURNEY_LENGTH_DISTRIBUTION = CONFORMED + """
SELECT sessions, count(*) AS journeys, sum(revenue) AS revenue
FROM (SELECT conv_id, count(*) AS sessions, any_value(revenue) AS revenue FROM j GROUP BY conv_id)
GROUP BY sessions"""

TIME_TO_CONVERSION_BY_CHANNEL = CONFORMED + """
SELECT channel_name, count(*) AS journey_rows, avg(time_to_conv) AS mean_hours,
  max(time_to_conv) AS max_hours, count(*) FILTER (WHERE time_to_conv = 0) AS same_second
FROM j GROUP BY channel_name"""

CHANNEL_LABEL_AUDIT = CONFORMED + """
SELECT channel_name, count(*) AS sessions,
  channel_name IN ('Direct', 'Email_Newsletter') AS donor_initializer_holder,
  channel_name = 'SEO - Brand' AS donor_closer
FROM s GROUP BY channel_name"""

CONSTRAINT_AUDIT = """
SELECT 'conversions' AS table_name, 'not_null' AS rule, col AS column_name, n AS violations FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE conv_id IS NULL) AS conv_id,
                  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                  count(*) FILTER (WHERE conv_date IS NULL) AS conv_date,
                  count(*) FILTER (WHERE conv_time IS NULL) AS conv_time,
                  count(*) FILTER (WHERE revenue IS NULL) AS revenue FROM conversions)
  ON COLUMNS(*) INTO NAME col VALUE n)
UNION ALL SELECT 'conversions', 'unique_key', 'conv_id',
  count(conv_id) - count(DISTINCT conv_id) FROM conversions
UNION ALL SELECT 'session_costs', 'not_null', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM session_costs
UNION ALL SELECT 'session_costs', 'unique_key', 'session_id',
  count(session_id) - count(DISTINCT session_id) FROM session_costs
UNION ALL SELECT 'session_sources', 'not_null', col, n FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE session_id IS NULL) AS session_id,
                  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                  count(*) FILTER (WHERE event_date IS NULL) AS event_date,
                  count(*) FILTER (WHERE event_time IS NULL) AS event_time,
                  count(*) FILTER (WHERE channel_name IS NULL) AS channel_name,
                  count(*) FILTER (WHERE holder_engagement IS NULL) AS holder_engagement,
                  count(*) FILTER (WHERE closer_engagement IS NULL) AS closer_engagement,
                  count(*) FILTER (WHERE impression_interaction IS NULL) AS impression_interaction
           FROM session_sources)
  ON COLUMNS(*) INTO NAME col VALUE n)
UNION ALL SELECT 'session_sources', 'unique_key', 'session_id',
  count(session_id) - count(DISTINCT session_id) FROM session_sources
UNION ALL SELECT 'attribution_customer_journey', 'not_null', col, n FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE conv_id IS NULL) AS conv_id,
                  count(*) FILTER (WHERE session_id IS NULL) AS session_id,
                  count(*) FILTER (WHERE ihc IS NULL) AS ihc FROM attribution_customer_journey)
  ON COLUMNS(*) INTO NAME col VALUE n)
UNION ALL SELECT 'attribution_customer_journey', 'unique_key', 'conv_id,session_id',
  count(*) FILTER (WHERE conv_id IS NOT NULL AND session_id IS NOT NULL)
  - count(DISTINCT (conv_id, session_id)) FILTER (WHERE conv_id IS NOT NULL AND session_id IS NOT NULL)
  FROM attribution_customer_journey
UNION ALL SELECT 'channel_reporting', 'not_null', col, n FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE channel_name IS NULL) AS channel_name,
                  count(*) FILTER (WHERE date IS NULL) AS date,
                  count(*) FILTER (WHERE cost IS NULL) AS cost,
                  count(*) FILTER (WHERE ihc IS NULL) AS ihc,
                  count(*) FILTER (WHERE ihc_revenue IS NULL) AS ihc_revenue FROM channel_reporting)
  ON COLUMNS(*) INTO NAME col VALUE n)
UNION ALL SELECT 'channel_reporting', 'unique_key', 'channel_name,date',
  count(*) FILTER (WHERE channel_name IS NOT NULL AND date IS NOT NULL)
  - count(DISTINCT (channel_name, date)) FILTER (WHERE channel_name IS NOT NULL AND date IS NOT NULL)
  FROM channel_reporting"""

PHASE_ATTRIBUTION = MODEL + """
SELECT conv_id, session_id, initializer_share, holder_share, closer_share,
  (initializer_share + holder_share + closer_share) / 3 AS ihc FROM shares"""

REDISTRIBUTE_CREDIT = MODEL + """
SELECT conv_id, session_id, initializer_share, holder_share, closer_share, ihc FROM m"""

PHASE_CREDIT_BY_CHANNEL = MODEL + """
SELECT channel_name, count(*) AS touchpoints, sum(initializer_share) AS initializer,
  sum(holder_share) AS holder, sum(closer_share) AS closer, sum(ihc) AS ihc
FROM m GROUP BY channel_name"""

MODEL_CHANNEL_REPORT = MODEL + """
SELECT s.channel_name, s.event_date AS date, sum(coalesce(k.cost, 0)) AS cost,
  sum(coalesce(m.ihc, 0)) AS ihc, sum(coalesce(m.ihc * c.revenue, 0)) AS ihc_revenue
FROM s LEFT JOIN k ON k.session_id = s.session_id
LEFT JOIN m ON m.session_id = s.session_id
LEFT JOIN c ON c.conv_id = m.conv_id
GROUP BY s.channel_name, s.event_date"""

ATTRIBUTED_SESSIONS = CONFORMED + "SELECT * FROM att"

CHANNEL_DAILY_REPORT = CONFORMED + "SELECT * FROM report"

CHANNEL_DAILY_REPORT_PER_SESSION = CONFORMED + """
SELECT r.channel_name, r.date, coalesce(p.cost, 0) AS cost, r.ihc, r.ihc_revenue
FROM report r LEFT JOIN (
  SELECT s.channel_name, s.event_date, sum(coalesce(k.cost, 0)) AS cost
  FROM s LEFT JOIN k ON k.session_id = s.session_id GROUP BY s.channel_name, s.event_date) p
ON p.channel_name = r.channel_name AND p.event_date = r.date"""

_KPI = """
  CASE WHEN ihc > 0 THEN cost / ihc ELSE 'inf'::DOUBLE END AS CPO,
  CASE WHEN cost > 0 THEN ihc_revenue / cost ELSE 0.0 END AS ROAS"""

CHANNEL_KPI_REPORT = CONFORMED + f"SELECT *, {_KPI} FROM report"

COST_PER_ORDER = """
SELECT channel_name, date, CASE WHEN ihc > 0 THEN cost / ihc ELSE 'inf'::DOUBLE END AS CPO
FROM channel_reporting"""

RETURN_ON_AD_SPEND = """
SELECT channel_name, date, CASE WHEN cost > 0 THEN ihc_revenue / cost ELSE 0.0 END AS ROAS
FROM channel_reporting"""

ORDER_REPORT = """
SELECT channel_name, date, row_number() OVER (ORDER BY date, channel_name) AS position
FROM channel_reporting"""

UNATTRIBUTED_SPEND = CONFORMED + """
SELECT s.channel_name, s.event_date AS date, count(*) AS sessions, sum(coalesce(k.cost, 0)) AS cost
FROM s LEFT JOIN k ON k.session_id = s.session_id
WHERE s.session_id NOT IN (SELECT session_id FROM cr)
GROUP BY s.channel_name, s.event_date"""

CHANNEL_PERIOD_SUMMARY = CONFORMED + f"""
SELECT *, {_KPI} FROM (
  SELECT channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
  FROM report WHERE date BETWEEN '2026-11-01' AND '2026-11-30'
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY channel_name)"""

COST_DOUBLE_COUNT_AUDIT = CONFORMED + """
SELECT channel_name, cost_per_attribution, cost_per_session,
  cost_per_attribution - cost_per_session AS excess, credited_sessions FROM (
  SELECT s.channel_name,
    sum(coalesce(k.cost, 0) * greatest(coalesce(n.rows, 0), 1)) AS cost_per_attribution,
    sum(coalesce(k.cost, 0)) AS cost_per_session,
    count(*) FILTER (WHERE n.rows > 0) AS credited_sessions
  FROM s LEFT JOIN k ON k.session_id = s.session_id
  LEFT JOIN (SELECT session_id, count(*) AS rows FROM cr GROUP BY session_id) n
    ON n.session_id = s.session_id
  GROUP BY s.channel_name)"""

CREDIT_CONSERVATION_CHECK = CONFORMED + """
SELECT conv_id, credit_sum, sessions, outside_journey,
  CASE WHEN outside_journey = 0 AND abs(credit_sum - 1) <= 0.00005 * sessions + 1e-9
       THEN 'ok' ELSE 'bad' END AS status
FROM (
  SELECT cr.conv_id, sum(cr.ihc) AS credit_sum, count(*) AS sessions,
    count(*) FILTER (WHERE j.conv_id IS NULL) AS outside_journey
  FROM cr LEFT JOIN j ON j.conv_id = cr.conv_id AND j.session_id = cr.session_id
  GROUP BY cr.conv_id)"""

ORPHAN_CREDIT_AUDIT = CONFORMED + """
SELECT cr.conv_id, cr.session_id, cr.ihc,
  cr.session_id NOT IN (SELECT session_id FROM s) AS unknown_session,
  cr.conv_id NOT IN (SELECT conv_id FROM c) AS unknown_order
FROM cr
WHERE cr.session_id NOT IN (SELECT session_id FROM s) OR cr.conv_id NOT IN (SELECT conv_id FROM c)"""

ORDERS_TO_SCORE = CONFORMED + """
SELECT conv_id, any_value(conv_date) AS conv_date, count(*) AS sessions FROM j
WHERE conv_id NOT IN (SELECT conv_id FROM cr) GROUP BY conv_id"""

STALE_REPORT_ROWS = CONFORMED + """
SELECT coalesce(o.channel_name, f.channel_name) AS channel_name, coalesce(o.date, f.date) AS date,
  CASE WHEN f.channel_name IS NULL THEN 'only_stored' WHEN o.channel_name IS NULL THEN 'only_fresh'
       ELSE 'changed' END AS status,
  o.cost AS stored_cost, f.cost AS fresh_cost, o.ihc AS stored_ihc, f.ihc AS fresh_ihc,
  o.ihc_revenue AS stored_ihc_revenue, f.ihc_revenue AS fresh_ihc_revenue
FROM channel_reporting o FULL OUTER JOIN report f
  ON o.channel_name = f.channel_name AND o.date = f.date
WHERE f.channel_name IS NULL OR o.channel_name IS NULL
   OR abs(o.cost - f.cost) > 1e-9 * greatest(abs(o.cost), abs(f.cost), 1)
   OR abs(o.ihc - f.ihc) > 1e-9 * greatest(abs(o.ihc), abs(f.ihc), 1)
   OR abs(o.ihc_revenue - f.ihc_revenue) > 1e-9 * greatest(abs(o.ihc_revenue), abs(f.ihc_revenue), 1)"""

FILTER_OK_RESPONSES = RESPONSES + """
SELECT response_id, run_id, batch_id, received_at, attempts, entries::BIGINT AS entries FROM ok"""

RESPONSE_REJECTS = RESPONSES + """
SELECT response_id, run_id, batch_id, attempts, reason,
  CASE WHEN reason = 'bad_status' THEN code END AS status_code, error
FROM rr WHERE reason IS NOT NULL"""

FLATTEN_RESPONSES = RESPONSES + """
SELECT response_id, position::INTEGER AS position, conv_id, session_id, ihc FROM flat"""

RESPONSE_CONFLICTS = RESPONSES + """
SELECT conv_id, session_id, count(DISTINCT response_id) AS responses, min(ihc) AS min_ihc,
  max(ihc) AS max_ihc
FROM flat WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
GROUP BY conv_id, session_id
HAVING count(DISTINCT response_id) >= 2 AND min(ihc) <> max(ihc)"""

SCORING_RUN_SUMMARY = RESPONSES + """
SELECT rr.run_id, count(DISTINCT batch_id) AS batches, count(*) AS responses,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE attempts > 1) AS retried,
  coalesce(sum(CASE WHEN reason IS NULL AND json_type(body::JSON, '$.value') = 'ARRAY'
                    THEN json_array_length(body::JSON, '$.value') ELSE 0 END), 0)::BIGINT AS credit_entries,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM rr GROUP BY rr.run_id"""

HOURLY_RESPONSE_COUNTS = RESPONSES + """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS responses,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM rr GROUP BY 1"""

# Stored credit after loading the archive, with the first-offer rule.
_INGEST = """,
offers AS (SELECT * FROM flat WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL),
first_offer AS (
  SELECT conv_id, session_id, arg_min(ihc, (received_at, response_id, position)) AS ihc
  FROM offers GROUP BY conv_id, session_id),
scored AS (
  SELECT conv_id, session_id, ihc FROM cr
  UNION ALL
  SELECT f.conv_id, f.session_id, f.ihc FROM first_offer f
  WHERE NOT EXISTS (SELECT 1 FROM cr WHERE cr.conv_id = f.conv_id AND cr.session_id = f.session_id))
"""

INGEST_SCORER_RESPONSES = CONFORMED + "," + RESPONSES.replace("WITH", "", 1) + _INGEST + """
SELECT * FROM scored"""

TOUCHED_REPORT_DATES = CONFORMED + "," + RESPONSES.replace("WITH", "", 1) + _INGEST + """
SELECT s.channel_name, s.event_date AS date, count(*) AS new_pairs
FROM scored n JOIN s ON s.session_id = n.session_id
WHERE NOT EXISTS (SELECT 1 FROM cr WHERE cr.conv_id = n.conv_id AND cr.session_id = n.session_id)
GROUP BY s.channel_name, s.event_date"""

MODEL_VS_SCORER_CREDIT = MODEL + "," + RESPONSES.replace("WITH", "", 1) + _INGEST + """,
both_orders AS (SELECT DISTINCT conv_id FROM scored INTERSECT SELECT DISTINCT conv_id FROM m),
sc AS (SELECT s.channel_name, sum(x.ihc) AS scorer_ihc FROM scored x JOIN s ON s.session_id = x.session_id
       WHERE x.conv_id IN (SELECT conv_id FROM both_orders) GROUP BY s.channel_name),
mc AS (SELECT channel_name, sum(ihc) AS model_ihc FROM m
       WHERE conv_id IN (SELECT conv_id FROM both_orders) GROUP BY channel_name)
SELECT coalesce(sc.channel_name, mc.channel_name) AS channel_name,
  coalesce(scorer_ihc, 0) AS scorer_ihc, coalesce(model_ihc, 0) AS model_ihc,
  coalesce(scorer_ihc, 0) - coalesce(model_ihc, 0) AS difference
FROM sc FULL OUTER JOIN mc ON sc.channel_name = mc.channel_name"""

JOURNEY_NULL_AUDIT = f"""
WITH
rc AS (SELECT *, {_TS_ORDER} AS conv_datetime FROM conversions),
rs AS (SELECT *, {_TS_SESSION} AS session_datetime FROM session_sources),
rj AS (
  SELECT rc.conv_id, rc.user_id, rs.session_id, rs.channel_name, rs.holder_engagement,
         rs.closer_engagement, rs.impression_interaction
  FROM rc JOIN rs ON rc.user_id = rs.user_id AND rs.session_datetime <= rc.conv_datetime
  WHERE rc.conv_datetime IS NOT NULL AND rs.session_datetime IS NOT NULL)
SELECT column_name, true AS present, nulls FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE conv_id IS NULL) AS conv_id,
                  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                  count(*) FILTER (WHERE session_id IS NULL) AS session_id,
                  count(*) FILTER (WHERE channel_name IS NULL) AS channel_name,
                  count(*) FILTER (WHERE holder_engagement IS NULL) AS holder_engagement,
                  count(*) FILTER (WHERE closer_engagement IS NULL) AS closer_engagement,
                  count(*) FILTER (WHERE impression_interaction IS NULL) AS impression_interaction
           FROM rj)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""

_UNIFIED = CONFORMED + """,
labels AS (
  SELECT channel_name, count(*) AS sessions,
         lower(regexp_replace(strip_accents(nfc_normalize(replace(channel_name, 'ﬁ', 'fi'))), '[^\\p{L}\\p{N}]', '', 'g')) AS core
  FROM s GROUP BY channel_name),
keyed AS (SELECT *, CASE WHEN core = '' THEN channel_name ELSE '' END AS own FROM labels),
unified AS (
  SELECT channel_name,
         first_value(channel_name) OVER (PARTITION BY core, own ORDER BY sessions DESC, channel_name) AS unified_name, sessions
  FROM keyed)
"""

UNIFY_CHANNEL_LABELS = _UNIFIED + "SELECT * FROM unified"

CONVERSION_PATHS = _UNIFIED + """,
walked AS (
  SELECT conv_id, i, unified_name, revenue, time_to_conv, lag(unified_name) OVER (PARTITION BY conv_id ORDER BY i) AS before
  FROM pos JOIN unified USING (channel_name)),
journeys AS (
  SELECT conv_id, list(unified_name ORDER BY i) FILTER (before IS DISTINCT FROM unified_name) AS path,
         any_value(revenue) AS revenue, count(*) AS sessions, max(time_to_conv) AS hours
  FROM walked GROUP BY conv_id)
SELECT path, count(*) AS orders, sum(revenue) AS revenue, sum(sessions) AS sessions, avg(hours) AS mean_hours
FROM journeys GROUP BY path"""

ACQUISITION_COHORTS = CONFORMED + """,
orders AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY conv_datetime, conv_id) AS nth
  FROM ct WHERE conv_datetime IS NOT NULL AND user_id <> 'anonymous'),
customers AS (
  SELECT o.user_id, any_value(o.conv_date)[:7] AS cohort_month, any_value(p.channel_name) FILTER (p.i = 1) AS channel_name,
         coalesce(sum(p.cost), 0) AS cost
  FROM orders o LEFT JOIN pos p USING (conv_id) WHERE o.nth = 1 GROUP BY o.user_id),
cohorts AS (
  SELECT cohort_month, channel_name, count(*) AS customers, sum(cost) AS acquisition_cost FROM customers GROUP BY ALL),
months AS (
  SELECT cohort_month, channel_name,
         date_diff('month', (cohort_month || '-01')::DATE, (conv_date[:7] || '-01')::DATE)::INTEGER AS month_number,
         count(DISTINCT user_id) AS buyers, count(*) AS orders, sum(revenue) AS revenue
  FROM orders JOIN customers USING (user_id) GROUP BY ALL)
SELECT m.cohort_month, m.channel_name, month_number, customers, acquisition_cost, buyers, orders, revenue,
       sum(revenue) OVER (PARTITION BY m.cohort_month, m.channel_name ORDER BY month_number) AS cumulative_revenue
FROM months m JOIN cohorts c ON c.cohort_month = m.cohort_month AND c.channel_name IS NOT DISTINCT FROM m.channel_name"""

TOUCH_RULE_COMPARISON = CONFORMED + """,
o AS (SELECT conv_id, any_value(revenue) AS revenue FROM j WHERE conv_id IN (SELECT conv_id FROM cr) GROUP BY conv_id),
given AS (
  SELECT channel_name, revenue, (i = 1)::DOUBLE AS f, (i = n)::DOUBLE AS l, 1.0 / n AS e, 0.0 AS g
  FROM pos WHERE conv_id IN (SELECT conv_id FROM cr)
  UNION ALL
  SELECT s.channel_name, o.revenue, 0, 0, 0, cr.ihc FROM cr JOIN o USING (conv_id) JOIN s USING (session_id))
SELECT channel_name, sum(f) AS first_touch, sum(l) AS last_touch, sum(e) AS linear, sum(g) AS stored,
       sum(f * revenue) AS first_touch_revenue, sum(l * revenue) AS last_touch_revenue,
       sum(e * revenue) AS linear_revenue, sum(g * revenue) AS stored_revenue
FROM given GROUP BY channel_name"""

CREDIT_DRIFT_BY_RUN = CONFORMED + "," + RESPONSES.strip().removeprefix("WITH") + """,
offers AS (
  SELECT conv_id, session_id, response_id, arg_min(ihc, position) AS ihc
  FROM flat WHERE conv_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT run_id, session_id, ihc,
         lag(ihc) OVER (PARTITION BY conv_id, session_id ORDER BY received_at, response_id) AS before
  FROM offers JOIN r1 USING (response_id))
SELECT run_id, channel_name, count(*) AS repeats, count(*) FILTER (ihc <> before) AS changed,
       sum(before) AS old_ihc, sum(ihc) AS new_ihc, sum(abs(ihc - before)) AS absolute_change
FROM compared LEFT JOIN s USING (session_id) WHERE before IS NOT NULL GROUP BY run_id, channel_name"""
