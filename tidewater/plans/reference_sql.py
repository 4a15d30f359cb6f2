"""Reference statements of the jobs' results in DuckDB SQL.

Each constant states, independently of Spark, what one job returns, over
views named after the tables (``ride_messages``, ``payments`` ...).  The
test suite runs them in DuckDB on small tables and compares the rows with
the Spark jobs.  Jobs whose result is an estimate, random or stamped with
the processing time have no statement here.
"""

from __future__ import annotations

# Distinct ride messages decoded into typed points; a field of the wrong JSON
# type is null, an integral number is accepted for a double.
_RIDES = """
WITH msgs AS (
  SELECT DISTINCT ON (message_id) message_id, publish_time, payload FROM ride_messages
), txt AS (
  SELECT message_id, publish_time, decode(payload) AS j FROM msgs
), obj AS (
  SELECT * FROM txt WHERE json_valid(j) AND json_type(j) = 'OBJECT'
), rides AS (
  SELECT message_id, publish_time,
    CASE WHEN json_type(j, '$.ride_id') = 'VARCHAR' THEN json_extract_string(j, '$.ride_id') END AS ride_id,
    CASE WHEN json_type(j, '$.point_idx') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.point_idx') AS BIGINT) END AS point_idx,
    CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.meter_reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.meter_reading') AS DOUBLE) END AS meter_reading,
    CASE WHEN json_type(j, '$.meter_increment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.meter_increment') AS DOUBLE) END AS meter_increment,
    CASE WHEN json_type(j, '$.ride_status') = 'VARCHAR' THEN json_extract_string(j, '$.ride_status') END AS ride_status,
    CASE WHEN json_type(j, '$.passenger_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.passenger_count') AS BIGINT) END AS passenger_count
  FROM obj
), drops AS (
  SELECT * FROM rides WHERE ride_status = 'dropoff'
)
"""

# Epoch-aligned bucket start of a timestamp, as a UTC timestamp with time zone.
def _bucket(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


_PAYMENTS = """
WITH pays AS (SELECT DISTINCT ON (payment_id) * FROM payments)
"""

RIDE_MESSAGE_DECODE = _RIDES + """
SELECT message_id, publish_time, ride_id, point_idx, latitude, longitude, "timestamp",
  CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
       THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS event_time,
  meter_reading, meter_increment, ride_status, passenger_count
FROM rides
"""

RIDE_MESSAGE_TOTALS = _RIDES + """
SELECT (SELECT count(*) FROM ride_messages) AS n_rows,
       (SELECT count(DISTINCT message_id) FROM ride_messages) AS n_messages,
       (SELECT count(*) FROM rides) AS n_decoded,
       (SELECT count(DISTINCT message_id) FROM ride_messages) - (SELECT count(*) FROM rides) AS n_rejected,
       (SELECT count(*) FROM drops) AS n_dropoffs
"""

TAXI_REVENUE_PER_MINUTE = _RIDES + f"""
SELECT {_bucket('publish_time', 60)} AS period_start, sum(meter_reading) AS total_cost, count(*) AS total_rides
FROM drops GROUP BY 1
"""

TAXI_REVENUE_PER_MINUTE_CONVERTED = _RIDES + f"""
, per_min AS (
  SELECT {_bucket('publish_time', 60)} AS period_start, count(*) AS total_rides, sum(meter_reading) AS total_cost_usd
  FROM drops GROUP BY 1)
SELECT period_start, total_rides, total_cost_usd,
  total_cost_usd * (SELECT max(rate) FROM exchange_rates WHERE src = 'USD' AND dst = 'EUR') AS total_cost_EUR,
  total_cost_usd * (SELECT max(rate) FROM exchange_rates WHERE src = 'USD' AND dst = 'CHF') AS total_cost_CHF
FROM per_min
"""

TAXI_DISCOUNTED_FARES = _RIDES + """
SELECT d.message_id, d.ride_id, d.passenger_count, d.meter_reading,
       d.meter_reading * f.discount AS meter_after_discount, f.discount
FROM drops d JOIN fare_discounts f ON d.passenger_count = f.passenger
"""

DISCOUNTED_REVENUE_PER_MINUTE = _RIDES + f"""
SELECT {_bucket('d.publish_time', 60)} AS period_start,
       sum(d.meter_reading) AS total_before_discount,
       sum(d.meter_reading * f.discount) AS total_after_discount,
       count(*) AS total_rides
FROM drops d JOIN fare_discounts f ON d.passenger_count = f.passenger
GROUP BY 1
"""

TAXI_FARES_MULTI_CURRENCY = _RIDES + """
SELECT message_id, ride_id, meter_reading,
  meter_reading * (SELECT max(rate) FROM exchange_rates WHERE src = 'USD' AND dst = 'EUR') AS meter_reading_EUR,
  meter_reading * (SELECT max(rate) FROM exchange_rates WHERE src = 'USD' AND dst = 'CHF') AS meter_reading_CHF
FROM drops
"""

FARE_TOTAL_PER_PASSENGER_COUNT = _RIDES + """
SELECT passenger_count, sum(meter_reading) AS total_fare, count(*) AS n_dropoffs, avg(meter_reading) AS mean_fare
FROM drops GROUP BY passenger_count
"""

POINTS_PER_RIDE = _RIDES + """
SELECT ride_id, count(*) AS n_points, min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM rides GROUP BY ride_id
"""

RIDE_STATUS_TRAIL = _RIDES + f"""
SELECT ride_id, {_bucket('publish_time', 3600)} AS hour_start,
       coalesce(string_agg(ride_status, '. ' ORDER BY publish_time, message_id), '') AS trail,
       count(ride_status) AS n_statuses
FROM rides WHERE ride_id IS NOT NULL GROUP BY 1, 2
"""

RIDE_POINT_LISTS = _RIDES + f"""
SELECT ride_id, {_bucket('publish_time', 3600)} AS hour_start,
       list(point_idx ORDER BY point_idx ASC NULLS LAST) AS points, count(*) AS n_points
FROM rides WHERE ride_id IS NOT NULL GROUP BY 1, 2
"""

TOP_FARES_PER_PASSENGER_COUNT = _RIDES + """
, ranked AS (
  SELECT passenger_count, meter_reading,
         row_number() OVER (PARTITION BY passenger_count ORDER BY meter_reading DESC) AS r
  FROM drops WHERE meter_reading IS NOT NULL)
SELECT passenger_count, list(meter_reading ORDER BY meter_reading DESC) AS top_fares
FROM ranked WHERE r <= 2 GROUP BY passenger_count
"""

TOP_FARES_GLOBAL = _RIDES + """
SELECT row_number() OVER (ORDER BY meter_reading DESC, message_id ASC) AS rank, message_id, ride_id, meter_reading
FROM drops WHERE meter_reading IS NOT NULL
ORDER BY meter_reading DESC, message_id ASC LIMIT 10
"""

BUSIEST_RIDES = _RIDES + """
, counts AS (SELECT ride_id, count(*) AS n_points FROM rides WHERE ride_id IS NOT NULL GROUP BY ride_id)
SELECT row_number() OVER (ORDER BY n_points DESC, ride_id ASC) AS rank, ride_id, n_points,
       n_points / (SELECT sum(n_points) FROM counts) AS share
FROM counts ORDER BY n_points DESC, ride_id ASC LIMIT 10
"""

RIDE_SESSIONS = _RIDES + """
, ends AS (SELECT * FROM rides WHERE ride_status IN ('pickup', 'dropoff')),
marked AS (
  SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                   OR epoch_us(publish_time) - epoch_us(lag(publish_time) OVER w) >= 3600000000
                 THEN 1 ELSE 0 END AS starts
  FROM ends WINDOW w AS (PARTITION BY ride_id ORDER BY publish_time, message_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ride_id ORDER BY publish_time, message_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM marked)
SELECT ride_id, min(publish_time) AS session_start, max(publish_time) + INTERVAL 3600 SECOND AS session_end,
       count(*) AS n_messages, count(*) FILTER (WHERE ride_status = 'pickup') AS n_pickups,
       count(*) FILTER (WHERE ride_status = 'dropoff') AS n_dropoffs
FROM numbered GROUP BY ride_id, sess
"""

_PANES = _RIDES + """
, kept AS (SELECT * FROM rides WHERE ride_status IS DISTINCT FROM 'enroute'),
marked AS (
  SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                   OR epoch_us(publish_time) - epoch_us(lag(publish_time) OVER w) >= 3600000000
                 THEN 1 ELSE 0 END AS starts
  FROM kept WINDOW w AS (PARTITION BY ride_id ORDER BY publish_time, message_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ride_id ORDER BY publish_time, message_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM marked),
seq AS (
  SELECT *, min(publish_time) OVER (PARTITION BY ride_id, sess) AS session_start,
         row_number() OVER (PARTITION BY ride_id, sess ORDER BY publish_time, message_id) AS rn
  FROM numbered),
panes AS (
  SELECT ride_id, session_start, (rn - 1) // 2 AS pane_no, count(*) AS n,
         arg_max("timestamp", rn) FILTER (WHERE ride_status = 'pickup') AS pickup,
         arg_max("timestamp", rn) FILTER (WHERE ride_status = 'dropoff') AS dropoff
  FROM seq GROUP BY 1, 2, 3)
"""

TAXI_RIDE_PAIRS = _PANES + """
SELECT ride_id, session_start, pane_no, pickup, dropoff FROM panes WHERE n = 2
"""

RIDE_TRIP_DURATIONS = _PANES + """
, timed AS (
  SELECT ride_id, session_start, pane_no,
    CASE WHEN regexp_full_match(pickup, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
         THEN TRY_CAST(pickup AS TIMESTAMPTZ) END AS pickup_time,
    CASE WHEN regexp_full_match(dropoff, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
         THEN TRY_CAST(dropoff AS TIMESTAMPTZ) END AS dropoff_time
  FROM panes WHERE n = 2)
SELECT ride_id, session_start, pane_no, pickup_time, dropoff_time,
       (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS duration_s
FROM timed WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
"""

MESSAGE_UNION = """
SELECT 'ride' AS source, message_id, publish_time, payload FROM ride_messages
UNION ALL
SELECT 'sensor' AS source, message_id, publish_time, encode(line) AS payload FROM sensor_lines
"""

TAXI_MESSAGE_RELAY = """
WITH d AS (SELECT DISTINCT ON (message_id) decode(payload) AS j FROM ride_messages),
o AS (SELECT j FROM d WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND NOT regexp_matches(CAST(json_structure(j) AS VARCHAR), '"(BOOLEAN|NULL)"'))
SELECT CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract(j, '$.passenger_count') AS BIGINT) AS passenger_count
FROM o
WHERE json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
"""

RIDE_PAYMENT_JOIN = _RIDES + """
, pays AS (SELECT DISTINCT ON (payment_id) * FROM payments)
SELECT d.ride_id, d.message_id, d.meter_reading, p.payment_id, p.currency, p.amount
FROM drops d JOIN pays p ON d.ride_id = p.ride_id
"""

RIDE_PAYMENT_COGROUP = _RIDES + """
, pays AS (SELECT DISTINCT ON (payment_id) * FROM payments),
f AS (SELECT ride_id, list(meter_reading ORDER BY meter_reading ASC NULLS LAST) AS fares
      FROM drops WHERE ride_id IS NOT NULL GROUP BY ride_id),
p AS (SELECT ride_id, list(payment_id ORDER BY payment_id) AS payment_ids FROM pays GROUP BY ride_id)
SELECT coalesce(f.ride_id, p.ride_id) AS ride_id,
       coalesce(f.fares, []::DOUBLE[]) AS fares, coalesce(p.payment_ids, []::BIGINT[]) AS payment_ids
FROM f FULL OUTER JOIN p ON f.ride_id = p.ride_id
"""

RIDE_PAYMENT_RECONCILIATION = _RIDES + """
, pays AS (SELECT DISTINCT ON (payment_id) * FROM payments),
usd AS (SELECT src, max(rate) AS rate FROM exchange_rates WHERE dst = 'USD' GROUP BY src),
f AS (SELECT ride_id, count(*) AS n_dropoffs, sum(meter_reading) AS fare
      FROM drops WHERE ride_id IS NOT NULL GROUP BY ride_id),
p AS (SELECT p.ride_id, count(*) AS n_payments,
             sum(CASE WHEN u.rate IS NOT NULL AND p.amount IS NOT NULL THEN p.amount * u.rate END) AS paid_usd,
             count(*) FILTER (WHERE u.rate IS NULL OR p.amount IS NULL) AS n_unconvertible
      FROM pays p LEFT JOIN usd u ON p.currency = u.src GROUP BY p.ride_id)
SELECT coalesce(f.ride_id, p.ride_id) AS ride_id, coalesce(n_dropoffs, 0) AS n_dropoffs, fare,
       coalesce(n_payments, 0) AS n_payments, paid_usd, coalesce(n_unconvertible, 0) AS n_unconvertible,
       paid_usd - fare AS balance
FROM f FULL OUTER JOIN p ON f.ride_id = p.ride_id
"""

# -- payments -------------------------------------------------------------------

PAYMENTS_PER_CURRENCY = _PAYMENTS + """
SELECT currency, count(*) AS n_payments, sum(amount) AS total_amount, count(*) FILTER (WHERE amount < 0) AS n_refunds
FROM pays GROUP BY currency
"""

PAYMENT_MEAN_AMOUNT = _PAYMENTS + """
SELECT count(*) AS n_payments, avg(amount) AS mean_amount
FROM pays WHERE currency = 'USD' AND amount IS NOT NULL
"""

PAYMENT_CURRENCY_CONVERT = _PAYMENTS + """
, r AS (SELECT src, dst, max(rate) AS rate FROM exchange_rates GROUP BY src, dst)
SELECT p.payment_id, p.currency AS Original,
  p.amount * (SELECT rate FROM r WHERE r.src = p.currency AND r.dst = 'USD') AS USD,
  p.amount * (SELECT rate FROM r WHERE r.src = p.currency AND r.dst = 'EUR') AS EUR,
  p.amount * (SELECT rate FROM r WHERE r.src = p.currency AND r.dst = 'CHF') AS CHF,
  p.amount * (SELECT rate FROM r WHERE r.src = p.currency AND r.dst = 'GBP') AS GBP,
  p.amount * (SELECT rate FROM r WHERE r.src = p.currency AND r.dst = 'SEK') AS SEK
FROM pays p WHERE p.currency IN (SELECT src FROM exchange_rates)
"""

PAYMENT_DAILY_TOTALS_USD = _PAYMENTS + """
, usd AS (SELECT src, max(rate) AS rate FROM exchange_rates WHERE dst = 'USD' GROUP BY src)
SELECT CAST(to_timestamp(floor(epoch_us(p.paid_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       p.currency, count(*) AS n_payments, sum(p.amount) AS total_amount, sum(p.amount * u.rate) AS total_usd
FROM pays p JOIN usd u ON p.currency = u.src
WHERE p.amount IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_WINDOWED_RATE = _PAYMENTS + """
, usd AS (SELECT *, (epoch_us(paid_at) // 50000000 * 50000000 + 49999999) // 100000000 AS w
          FROM pays WHERE currency = 'USD' AND amount IS NOT NULL),
t AS (SELECT epoch_us(tick_time) // 100000000 AS w, count(*) AS n, max(rate) AS rate
      FROM rate_ticks WHERE currency = 'EUR' GROUP BY 1)
SELECT u.payment_id, u.paid_at, u.amount, t.rate, u.amount * t.rate AS amount_converted
FROM usd u JOIN t ON u.w = t.w WHERE t.n = 1
"""

# -- sensors --------------------------------------------------------------------

_READINGS = """
WITH msgs AS (SELECT DISTINCT ON (message_id) * FROM sensor_lines),
parts AS (
  SELECT message_id, publish_time, string_split(line, ',') AS f FROM msgs),
trimmed AS (
  SELECT message_id, publish_time, f,
         regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v
  FROM parts WHERE len(f) >= 5),
readings AS (
  SELECT message_id, publish_time, f[1] AS source_timestamp, f[2] AS factory_code, f[3] AS machine_id,
         f[4] AS variable_name,
         CASE WHEN regexp_full_match(v, '[+-]?NaN') THEN 'NaN'::DOUBLE
              WHEN v = '-Infinity' THEN '-Infinity'::DOUBLE
              WHEN regexp_full_match(v, '[+]?Infinity') THEN 'Infinity'::DOUBLE
              ELSE CAST(v AS DOUBLE) END AS value
  FROM trimmed
  WHERE regexp_full_match(v, '[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)'))
"""

SENSOR_LINE_PARSE = _READINGS + """
SELECT message_id, publish_time, source_timestamp, factory_code, machine_id, variable_name, value FROM readings
"""

SENSOR_ERROR_LINES = _READINGS + """
SELECT message_id,
       source_timestamp || ',' || factory_code || ',' || machine_id || ',' || variable_name || ',' ||
       CASE WHEN value = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST(value AS VARCHAR) END AS line
FROM readings WHERE NOT isnan(value) AND value < 10
"""

SENSOR_QUALITY_COUNTERS = _READINGS + """
SELECT (SELECT count(*) FROM sensor_lines) AS n_rows,
       (SELECT count(*) FROM msgs) AS n_messages,
       count(*) AS n_readings,
       (SELECT count(*) FROM msgs) - count(*) AS n_rejected,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 10) AS n_bad,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 0) AS n_negative,
       count(*) FILTER (WHERE isnan(value)) AS n_nan
FROM readings
"""

SENSOR_MEAN_PER_MACHINE = _READINGS + """
SELECT factory_code, machine_id, count(*) AS n_readings, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM readings WHERE isfinite(value) GROUP BY 1, 2
"""

SENSOR_READINGS_PER_WINDOW = _READINGS + f"""
SELECT {_bucket('publish_time', 10)} AS window_start,
       {_bucket('publish_time', 10)} + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_readings, sum(value) FILTER (WHERE isfinite(value)) AS total_value
FROM readings GROUP BY 1, 2
"""

SENSOR_FACTORY_DAILY_SUMMARY = _READINGS + """
SELECT CAST(to_timestamp(floor(epoch_us(publish_time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       factory_code, count(*) AS n_readings,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 10) AS n_bad,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 0) AS n_negative,
       avg(value) FILTER (WHERE isfinite(value) AND value >= 10) AS mean_good,
       max(value) FILTER (WHERE isfinite(value)) AS max_value
FROM readings GROUP BY 1, 2
"""

SENSOR_MEAN_MERGEABLE = _READINGS + """
, good AS (SELECT * FROM readings WHERE isfinite(value) AND value >= 10)
SELECT factory_code, count(*) AS n_readings, avg(value) AS mean_value FROM good GROUP BY factory_code
UNION ALL
SELECT NULL AS factory_code, count(*) AS n_readings, avg(value) AS mean_value FROM good
"""

SENSOR_MEAN_USER_COMBINE = _READINGS + """
SELECT factory_code, avg(value) AS mean_value FROM readings WHERE isfinite(value) AND value >= 10 GROUP BY 1
"""

SENSOR_TOP_READINGS_PER_MACHINE = _READINGS + """
, ranked AS (
  SELECT factory_code, machine_id, value,
         row_number() OVER (PARTITION BY factory_code, machine_id ORDER BY value DESC) AS r
  FROM readings WHERE isfinite(value))
SELECT factory_code, machine_id, list(value ORDER BY value DESC) AS top_values
FROM ranked WHERE r <= 3 GROUP BY 1, 2
"""

SENSOR_PARTITION_BY_FACTORY = _READINGS + """
SELECT message_id, factory_code, machine_id, value,
       CAST(CAST(regexp_extract(factory_code, '(\\d+)$', 1) AS HUGEINT) % 4 AS INTEGER) AS output_index
FROM readings WHERE regexp_matches(factory_code, '\\d$')
"""

SENSOR_TAGGED_OUTPUTS = _READINGS + """
SELECT message_id, 'main' AS tag, factory_code, value FROM readings
UNION ALL SELECT message_id, 'low', factory_code, value FROM readings WHERE NOT isnan(value) AND value < 10
UNION ALL SELECT message_id, 'negative', factory_code, value FROM readings WHERE NOT isnan(value) AND value < 0
UNION ALL SELECT message_id, 'nan', factory_code, value FROM readings WHERE isnan(value)
"""

MACHINE_ACTIVITY_SESSIONS = _READINGS + """
, marked AS (
  SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                   OR epoch_us(publish_time) - epoch_us(lag(publish_time) OVER w) >= 300000000
                 THEN 1 ELSE 0 END AS starts
  FROM readings WINDOW w AS (PARTITION BY factory_code, machine_id ORDER BY publish_time, message_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY factory_code, machine_id ORDER BY publish_time, message_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM marked)
SELECT factory_code, machine_id, min(publish_time) AS session_start,
       max(publish_time) + INTERVAL 300 SECOND AS session_end, count(*) AS n_readings,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM numbered GROUP BY factory_code, machine_id, sess
"""

# -- text -----------------------------------------------------------------------

_WORDS = """
WITH w AS (
  SELECT line_id, file_name, publish_time, unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+')) AS word
  FROM text_lines)
"""

WORD_COUNT = _WORDS + """
SELECT word, count(*) AS count FROM w GROUP BY word
"""

WORD_COUNT_STREAM = _WORDS + f"""
SELECT {_bucket('publish_time', 60)} AS window_start, word, count(*) AS count FROM w GROUP BY 1, 2
"""

SPLIT_WORDS = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, string_split(text, ' ') AS t FROM text_lines)
"""

TOP_WORDS_PER_FILE = _WORDS + """
, c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word ASC) AS rank FROM c)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 2
"""

TEXT_SEARCH_INDEX = """
WITH w AS (
  SELECT file_name, line_no, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+'))) AS word FROM text_lines),
c AS (SELECT word, file_name, count(*) AS count, min(line_no) AS first_line_no FROM w GROUP BY 1, 2)
SELECT word, file_name, count, first_line_no, count(*) OVER (PARTITION BY word) AS n_files,
       count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""

FILE_TITLES_CONCAT = """
SELECT coalesce(string_agg(text, '. ' ORDER BY file_name), '') AS titles, count(*) AS n_files
FROM text_lines WHERE line_no = 1
"""

# -- persons ----------------------------------------------------------------------

PERSON_JSON_VALIDATE = """
SELECT line_id, json_extract_string(line, '$.ssn') AS ssn, json_extract_string(line, '$.firstname') AS firstname,
       json_extract_string(line, '$.lastname') AS lastname
FROM person_lines
WHERE format = 'json' AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.ssn') = 'VARCHAR' AND json_type(line, '$.firstname') = 'VARCHAR'
  AND coalesce(json_type(line, '$.lastname'), 'NULL') IN ('NULL', 'VARCHAR')
"""

_CSV = """
WITH rec AS (
  SELECT line_id, file_name, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,]*)(?:,(?:"(?:[^"]|"")*"|[^,]*))*') AS balanced,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                      THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM person_lines WHERE format = 'csv' AND line_no <> 1 AND line <> ''),
valid AS (
  SELECT line_id, file_name, f[1] AS ssn, f[2] AS firstname, nullif(f[3], '') AS lastname
  FROM rec WHERE balanced AND len(f) = 3 AND f[1] <> '' AND f[2] <> '')
"""

PERSON_CSV_VALIDATE = _CSV + """
SELECT line_id, ssn, firstname, lastname FROM valid
"""

PERSON_REGISTRY = _CSV + f"""
, p AS (SELECT line_id, ssn, firstname, lastname FROM valid UNION ALL {PERSON_JSON_VALIDATE}),
m AS (SELECT *, coalesce(lag(line_id) OVER o IS NULL OR firstname <> lag(firstname) OVER o
                         OR lastname IS DISTINCT FROM lag(lastname) OVER o, true) AS changed
      FROM p WINDOW o AS (PARTITION BY ssn ORDER BY line_id)),
v AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY ssn ORDER BY line_id) AS version FROM m),
g AS (SELECT ssn, version, min(firstname) AS firstname, min(lastname) AS lastname,
             min(line_id) AS from_line_id, count(*) AS n_lines FROM v GROUP BY ssn, version)
SELECT ssn, version, firstname, lastname, from_line_id,
       lead(from_line_id) OVER (PARTITION BY ssn ORDER BY version) AS to_line_id, n_lines
FROM g
"""

PERSON_FILE_QUALITY = _CSV + """
, js AS (
  SELECT line_id, file_name, json_extract_string(line, '$.ssn') AS ssn
  FROM person_lines
  WHERE format = 'json' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.ssn') = 'VARCHAR' AND json_type(line, '$.firstname') = 'VARCHAR'
    AND coalesce(json_type(line, '$.lastname'), 'NULL') IN ('NULL', 'VARCHAR')),
ok AS (SELECT line_id, file_name, ssn FROM valid UNION ALL SELECT line_id, file_name, ssn FROM js),
per_file AS (SELECT file_name, min(format) AS format, count(*) AS n_lines,
                    count(*) FILTER (WHERE format = 'csv' AND (line_no = 1 OR line = '')) AS n_skipped
             FROM person_lines GROUP BY file_name)
SELECT p.file_name, p.format, p.n_lines, coalesce(o.n_valid, 0) AS n_valid,
       p.n_lines - coalesce(o.n_valid, 0) - p.n_skipped AS n_rejected, p.n_skipped,
       coalesce(o.n_distinct_ssn, 0) AS n_distinct_ssn
FROM per_file p LEFT JOIN (SELECT file_name, count(*) AS n_valid, count(DISTINCT ssn) AS n_distinct_ssn
                           FROM ok GROUP BY file_name) o ON p.file_name = o.file_name
"""

LOAD_DISCOUNT_TABLE = """
SELECT passenger, discount FROM fare_discounts
"""

# Query name -> reference statement.
SENSOR_FEED_OUTAGES = _READINGS + """
, gaps AS (
  SELECT factory_code, publish_time AS silent_from,
         lead(publish_time) OVER (PARTITION BY factory_code ORDER BY publish_time, message_id) AS silent_until,
         max(publish_time) OVER () AS newest
  FROM readings)
SELECT factory_code, silent_from, silent_until, epoch_us(silent_until - silent_from) / 1e6 AS duration_s
FROM gaps WHERE coalesce(silent_until, newest) - silent_from >= INTERVAL 300 SECOND
"""

TAXI_FARES_LIVE_RATES = _RIDES + """
, ticks AS (
  SELECT DISTINCT ON (currency, tick_time) currency, tick_time, rate FROM rate_ticks
  ORDER BY currency, tick_time, tick_id DESC
), wanted AS (
  SELECT drops.*, currency FROM drops, (SELECT DISTINCT currency FROM rate_ticks)
)
SELECT message_id, ride_id, publish_time, w.currency, meter_reading, rate, tick_time AS rate_time,
       meter_reading * rate AS fare
FROM wanted w ASOF LEFT JOIN ticks t ON w.currency = t.currency AND w.publish_time >= t.tick_time
"""

REFERENCE_SQL = {
    "sensor_feed_outages": SENSOR_FEED_OUTAGES,
    "taxi_fares_live_rates": TAXI_FARES_LIVE_RATES,
    "ride_message_decode": RIDE_MESSAGE_DECODE,
    "ride_message_totals": RIDE_MESSAGE_TOTALS,
    "taxi_revenue_per_minute": TAXI_REVENUE_PER_MINUTE,
    "taxi_revenue_per_minute_converted": TAXI_REVENUE_PER_MINUTE_CONVERTED,
    "taxi_discounted_fares": TAXI_DISCOUNTED_FARES,
    "discounted_revenue_per_minute": DISCOUNTED_REVENUE_PER_MINUTE,
    "taxi_fares_multi_currency": TAXI_FARES_MULTI_CURRENCY,
    "fare_total_per_passenger_count": FARE_TOTAL_PER_PASSENGER_COUNT,
    "points_per_ride": POINTS_PER_RIDE,
    "ride_status_trail": RIDE_STATUS_TRAIL,
    "ride_point_lists": RIDE_POINT_LISTS,
    "top_fares_per_passenger_count": TOP_FARES_PER_PASSENGER_COUNT,
    "top_fares_global": TOP_FARES_GLOBAL,
    "busiest_rides": BUSIEST_RIDES,
    "ride_sessions": RIDE_SESSIONS,
    "taxi_ride_pairs": TAXI_RIDE_PAIRS,
    "ride_trip_durations": RIDE_TRIP_DURATIONS,
    "message_union": MESSAGE_UNION,
    "taxi_message_relay": TAXI_MESSAGE_RELAY,
    "ride_payment_join": RIDE_PAYMENT_JOIN,
    "ride_payment_cogroup": RIDE_PAYMENT_COGROUP,
    "ride_payment_reconciliation": RIDE_PAYMENT_RECONCILIATION,
    "payments_per_currency": PAYMENTS_PER_CURRENCY,
    "payment_mean_amount": PAYMENT_MEAN_AMOUNT,
    "payment_currency_convert": PAYMENT_CURRENCY_CONVERT,
    "payment_daily_totals_usd": PAYMENT_DAILY_TOTALS_USD,
    "payment_windowed_rate": PAYMENT_WINDOWED_RATE,
    "sensor_line_parse": SENSOR_LINE_PARSE,
    "sensor_error_lines": SENSOR_ERROR_LINES,
    "sensor_quality_counters": SENSOR_QUALITY_COUNTERS,
    "sensor_mean_per_machine": SENSOR_MEAN_PER_MACHINE,
    "sensor_readings_per_window": SENSOR_READINGS_PER_WINDOW,
    "sensor_factory_daily_summary": SENSOR_FACTORY_DAILY_SUMMARY,
    "sensor_mean_mergeable": SENSOR_MEAN_MERGEABLE,
    "sensor_mean_user_combine": SENSOR_MEAN_USER_COMBINE,
    "sensor_top_readings_per_machine": SENSOR_TOP_READINGS_PER_MACHINE,
    "sensor_partition_by_factory": SENSOR_PARTITION_BY_FACTORY,
    "sensor_tagged_outputs": SENSOR_TAGGED_OUTPUTS,
    "machine_activity_sessions": MACHINE_ACTIVITY_SESSIONS,
    "text_search_index": TEXT_SEARCH_INDEX,
    "load_discount_table": LOAD_DISCOUNT_TABLE,
}
