"""Reference SQL for the readings jobs, written for DuckDB over the input tables.

Each constant states what one job returns, in plain SQL over views named
after the input tables.  The statements follow the definitions directly
(lateness as a running maximum in arrival order, ranks by a global window),
not the distributed methods of the Spark jobs, so the tests comparing the
two check the method as well as the code.
"""

# White space stripped from fields: space, tab, CR, LF, no-break space.
_WS = "(' ' || chr(9) || chr(13) || chr(10) || chr(160))"

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?'"

# Distinct records, their arrival rank and parsed fields.
PARSED_CTE = f"""
records AS (SELECT DISTINCT * FROM wire_messages),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY arrival, partition_id, record_offset, topic) AS seq
  FROM records
),
fields AS (
  SELECT *, string_split(line, '|') AS f FROM ranked
),
stripped AS (
  SELECT *,
    CASE WHEN line IS NOT NULL THEN trim(f[1], {_WS}) END AS f_sensor,
    CASE WHEN len(f) >= 2 THEN trim(f[2], {_WS}) END AS f_time,
    CASE WHEN len(f) >= 3 THEN trim(f[3], {_WS}) END AS f_value
  FROM fields
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f_time, {_TIME})
         THEN try_strptime(left(f_time, 16), '%Y-%m-%d %H:%M') END AS minute,
    CASE WHEN regexp_full_match(f_value, {_NUMBER}) THEN TRY_CAST(f_value AS DOUBLE) END AS number
  FROM stripped
),
parsed AS (
  SELECT topic, partition_id, record_offset, arrival, msg_key, line, seq, f_sensor AS sensor,
    CASE WHEN line IS NULL OR len(f) < 3 OR f_sensor = '' THEN 'missing_field'
         WHEN minute IS NULL THEN 'bad_time'
         WHEN number IS NULL THEN 'bad_value' END AS error,
    minute, number
  FROM typed
),
readings AS (
  SELECT topic, partition_id, record_offset, arrival, seq, sensor, minute AS ts,
         CASE WHEN error IS NULL THEN number ELSE 0.0 END AS value
  FROM parsed WHERE error IS NULL OR error = 'bad_value'
),
catalogued AS (
  SELECT r.*, c.family, c.kind, c.parent, c.local_name, c.site_id,
         date_trunc('day', r.ts - INTERVAL 1 MINUTE) + INTERVAL 1 DAY AS day_end
  FROM readings r JOIN meter_catalog c ON r.sensor = c.sensor
),
classified AS (
  SELECT *,
    coalesce(max(ts) OVER (PARTITION BY family ORDER BY arrival, partition_id, record_offset, topic
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             >= day_end + INTERVAL 2 DAY + INTERVAL 1 MINUTE, false) AS is_late
  FROM catalogued
),
accepted AS (SELECT * FROM classified WHERE NOT is_late)
"""

# Daily metrics over accepted readings, all days.
METRICS_CTE = (
    PARSED_CTE
    + """,
sensor_days AS (
  SELECT sensor, day_end, kind, family, sum(value) AS total, avg(value) AS mean
  FROM accepted GROUP BY sensor, day_end, kind, family
),
counters AS (
  SELECT sensor, day_end, value AS counter FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor, day_end
                                 ORDER BY ts DESC, arrival DESC, partition_id DESC, record_offset DESC) AS rn
    FROM accepted WHERE kind = 'cumulative') WHERE rn = 1
),
diffs AS (
  SELECT c.sensor, c.day_end, c.counter - p.counter AS value
  FROM counters c JOIN counters p ON p.sensor = c.sensor AND p.day_end = c.day_end - INTERVAL 1 DAY
),
children AS (
  SELECT c.parent AS sensor, s.day_end, sum(s.total) AS total
  FROM sensor_days s JOIN meter_catalog c ON c.sensor = s.sensor
  WHERE s.kind = 'interval' AND c.parent IS NOT NULL
  GROUP BY c.parent, s.day_end
),
metrics AS (
  SELECT 'AggDay' AS metric, sensor, day_end, mean AS value FROM sensor_days WHERE kind = 'gauge'
  UNION ALL SELECT 'AggDay', sensor, day_end, total FROM sensor_days WHERE kind = 'interval'
  UNION ALL SELECT 'AggDayMov', sensor, day_end, total FROM sensor_days WHERE kind = 'event'
  UNION ALL SELECT 'AggDayDiff', sensor, day_end, value FROM diffs
  UNION ALL SELECT 'AggDayRest', d.sensor, d.day_end, d.value - coalesce(ch.total, 0.0)
    FROM diffs d LEFT JOIN children ch ON ch.sensor = d.sensor AND ch.day_end = d.day_end
),
report AS (
  SELECT metric, sensor, metric || '[' || sensor || ']' AS label, day_end, value FROM metrics
  WHERE day_end > TIMESTAMP '2020-01-01 00:00:00' OR metric = 'AggDayMov'
)
"""
)

_METRIC_SELECT = "SELECT metric, sensor, label, day_end, value FROM report"

DAILY_REPORT_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT}"

DAILY_REPORT_CLOSED_SQL = f"""WITH {METRICS_CTE},
progress AS (SELECT family, max(ts) AS max_ts FROM catalogued GROUP BY family)
SELECT r.metric, r.sensor, r.label, r.day_end, r.value
FROM report r JOIN meter_catalog c ON c.sensor = r.sensor JOIN progress p ON p.family = c.family
WHERE p.max_ts >= r.day_end + INTERVAL 2 DAY + INTERVAL 1 MINUTE"""

CLOSED_DAILY_WINDOWS_SQL = f"SELECT * FROM ({DAILY_REPORT_CLOSED_SQL}) WHERE metric IN ('AggDay', 'AggDayMov')"

CLOSED_COUNTER_DIFFS_SQL = f"SELECT * FROM ({DAILY_REPORT_CLOSED_SQL}) WHERE metric = 'AggDayDiff'"

CLOSED_RESIDUALS_SQL = f"SELECT * FROM ({DAILY_REPORT_CLOSED_SQL}) WHERE metric = 'AggDayRest'"

TEMPERATURE_MEANS_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} r WHERE metric = 'AggDay' AND sensor IN (SELECT sensor FROM meter_catalog WHERE kind = 'gauge')"

ENERGY_SUMS_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} r WHERE metric = 'AggDay' AND sensor IN (SELECT sensor FROM meter_catalog WHERE kind = 'interval' AND family = 'energy')"

WATER_SUMS_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} r WHERE metric = 'AggDay' AND sensor IN (SELECT sensor FROM meter_catalog WHERE kind = 'interval' AND family = 'water')"

MOTION_COUNTS_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} WHERE metric = 'AggDayMov'"

METER_DIFFERENCES_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} WHERE metric = 'AggDayDiff'"

UNMETERED_RESIDUALS_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} WHERE metric = 'AggDayRest'"

DAILY_AND_DIFFERENCES_SQL = f"WITH {METRICS_CTE} {_METRIC_SELECT} WHERE metric <> 'AggDayRest'"

METER_GAPS_SQL = f"""WITH {METRICS_CTE},
bounds AS (SELECT sensor, min(day_end) AS lo, max(day_end) AS hi FROM counters GROUP BY sensor),
days AS (
  SELECT sensor, unnest(generate_series(lo + INTERVAL 1 DAY, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day_end
  FROM bounds WHERE hi > lo + INTERVAL 1 DAY
)
SELECT d.sensor, d.day_end FROM days d
WHERE NOT EXISTS (SELECT 1 FROM counters c WHERE c.sensor = d.sensor AND c.day_end = d.day_end)"""

BROKER_RECORDS_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset, timezone('UTC', arrival) AS arrival, msg_key, line, seq FROM ranked"""

PARSED_RECORDS_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset, seq, sensor,
  CASE WHEN error IS NULL OR error = 'bad_value' THEN minute END AS ts,
  CASE WHEN error IS NULL THEN number WHEN error = 'bad_value' THEN 0.0 END AS value,
  error
FROM parsed"""

QUARANTINED_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset, timezone('UTC', arrival) AS arrival, msg_key, line, error
FROM parsed WHERE error IN ('missing_field', 'bad_time')"""

EVENT_TIMES_SQL = f"""WITH {PARSED_CTE}
SELECT r.topic, r.partition_id, r.record_offset, r.sensor, r.ts,
  CASE WHEN s.tz IS NOT NULL THEN timezone('UTC', timezone(s.tz, r.ts)) END AS event_utc
FROM readings r LEFT JOIN meter_catalog c ON c.sensor = r.sensor LEFT JOIN sites s ON s.site_id = c.site_id"""

UNCATALOGUED_SENSORS_SQL = f"""WITH {PARSED_CTE}
SELECT sensor, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       timezone('UTC', min(arrival)) AS first_arrival
FROM readings WHERE sensor NOT IN (SELECT sensor FROM meter_catalog)
GROUP BY sensor"""

READINGS_BY_KIND_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset, sensor, ts, value,
  CASE WHEN kind = 'cumulative' THEN 'cumulative' ELSE 'other' END AS branch
FROM catalogued"""

LATE_FLAGS_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset, sensor, family, ts, day_end, value, is_late FROM classified"""

LATENESS_BY_DAY_SQL = f"""WITH {PARSED_CTE}
SELECT family, day_end, count(*) AS readings, count(*) FILTER (WHERE NOT is_late) AS accepted,
  count(*) FILTER (WHERE is_late) AS late, coalesce(sum(value) FILTER (WHERE is_late), 0.0) AS late_value_sum
FROM classified GROUP BY family, day_end"""

DAY_CLOSINGS_SQL = f"""WITH {PARSED_CTE},
days AS (SELECT family, day_end, count(*) AS readings FROM catalogued GROUP BY family, day_end),
closers AS (
  SELECT d.family, d.day_end, min(c.seq) AS close_seq
  FROM days d JOIN catalogued c
    ON c.family = d.family AND c.ts >= d.day_end + INTERVAL 2 DAY + INTERVAL 1 MINUTE
  GROUP BY d.family, d.day_end
)
SELECT d.family, d.day_end, d.readings, cl.close_seq IS NOT NULL AS closed, cl.close_seq,
  (SELECT timezone('UTC', r.arrival) FROM ranked r WHERE r.seq = cl.close_seq) AS close_arrival
FROM days d LEFT JOIN closers cl ON cl.family = d.family AND cl.day_end = d.day_end"""

# Stored tables ------------------------------------------------------------------

_RAW_ROWS = """
raw_rows AS (
  SELECT strftime(ts, '%Y-%m-%d %H:%M') || '-' || sensor AS row_key, sensor, ts, value, is_late,
         topic, partition_id, record_offset, arrival
  FROM classified
),
late_rows AS (
  SELECT strftime(ts, '%Y-%m-%d %H:%M') || '-' || sensor AS row_key, sensor, ts, value,
         topic, partition_id, record_offset, arrival
  FROM classified WHERE is_late AND kind = 'interval' AND family IN ('energy', 'water')
)"""

_CLOSED_REPORT = """
progress AS (SELECT family, max(ts) AS max_ts FROM catalogued GROUP BY family),
closed_report AS (
  SELECT r.* FROM report r JOIN meter_catalog c ON c.sensor = r.sensor JOIN progress p ON p.family = c.family
  WHERE p.max_ts >= r.day_end + INTERVAL 2 DAY + INTERVAL 1 MINUTE
),
aggregated_rows AS (
  SELECT strftime(day_end, '%Y-%m-%d %H:%M') || '-' || label AS row_key, label, day_end, value FROM closed_report
)"""

_STORED = f"""WITH {METRICS_CTE}, {_RAW_ROWS}, {_CLOSED_REPORT},
latest_raw AS (
  SELECT row_key, sensor, ts, value, arrival, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, partition_id DESC, record_offset DESC) AS rn,
           count(*) OVER (PARTITION BY row_key) AS versions
    FROM raw_rows) WHERE rn = 1
),
latest_late AS (
  SELECT row_key, sensor, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, partition_id DESC, record_offset DESC) AS rn
    FROM late_rows) WHERE rn = 1
),
stored AS (
  SELECT 'raw' AS store, row_key, sensor AS measurement, ts, value FROM latest_raw
  UNION ALL SELECT 'aggregated', row_key, label, day_end, value FROM aggregated_rows
  UNION ALL SELECT 'late', row_key, sensor, ts, value FROM latest_late
),
routes AS (SELECT route, store, local_names, coalesce(cursor, '0000000000') AS cursor FROM feed_routes),
named AS (SELECT s.*, c.local_name FROM stored s LEFT JOIN meter_catalog c ON c.sensor = s.measurement),
routed AS (
  SELECT r.route, r.local_names, r.cursor, n.*,
         (r.local_names IS NULL OR coalesce(list_contains(r.local_names, n.local_name), false)) AS kept
  FROM named n JOIN routes r ON r.store = n.store
)"""

RAW_LOG_SQL = f"""WITH {PARSED_CTE}, {_RAW_ROWS}
SELECT row_key, sensor, ts, value, is_late, topic, partition_id, record_offset, timezone('UTC', arrival) AS arrival
FROM raw_rows"""

LATE_LOG_SQL = f"""WITH {PARSED_CTE}, {_RAW_ROWS}
SELECT row_key, sensor, ts, value, topic, partition_id, record_offset, timezone('UTC', arrival) AS arrival
FROM late_rows"""

AGGREGATED_LOG_SQL = f"""WITH {METRICS_CTE}, {_CLOSED_REPORT}
SELECT row_key, label, day_end, value FROM aggregated_rows"""

STORED_LOG_SQL = f"""WITH {METRICS_CTE}, {_RAW_ROWS}, {_CLOSED_REPORT}
SELECT 'raw' AS store, row_key, sensor, ts, value,
  row_number() OVER (PARTITION BY row_key ORDER BY arrival, partition_id, record_offset, topic) AS version
FROM raw_rows
UNION ALL
SELECT 'aggregated', row_key, label, day_end, value, 1 FROM aggregated_rows
UNION ALL
SELECT 'late', row_key, sensor, ts, value,
  row_number() OVER (PARTITION BY row_key ORDER BY arrival, partition_id, record_offset, topic)
FROM late_rows"""

STORAGE_TEXTS_SQL = f"""WITH {PARSED_CTE}
SELECT topic, partition_id, record_offset,
  trim(f[2], {_WS}) || '-' || trim(f[1], {_WS}) AS row_key,
  trim(f[1], {_WS}) AS sensor_text, trim(f[2], {_WS}) AS datetime_text, trim(f[3], {_WS}) AS value_text
FROM fields WHERE topic <> 'new_topic' AND line IS NOT NULL AND len(f) >= 3"""

LATEST_RAW_SQL = f"""WITH {METRICS_CTE}, {_RAW_ROWS}
SELECT row_key, sensor, ts, value, timezone('UTC', arrival) AS arrival, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, partition_id DESC, record_offset DESC) AS rn,
         count(*) OVER (PARTITION BY row_key) AS versions
  FROM raw_rows) WHERE rn = 1"""

RAW_SNAPSHOT_SQL = f"""WITH {PARSED_CTE}, {_RAW_ROWS}
SELECT row_key, version_rank, sensor, ts, value, timezone('UTC', arrival) AS arrival FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key ORDER BY arrival DESC, partition_id DESC,
                                     record_offset DESC, topic DESC) AS INTEGER) AS version_rank
  FROM raw_rows) WHERE version_rank <= 4"""

TABLE_COUNTS_SQL = f"""WITH {METRICS_CTE}, {_RAW_ROWS}, {_CLOSED_REPORT}
SELECT 'raw' AS store, (SELECT count(*) FROM raw_rows) AS records
UNION ALL SELECT 'aggregated', (SELECT count(*) FROM aggregated_rows)
UNION ALL SELECT 'late', (SELECT count(*) FROM late_rows)"""

FEED_SCANS_SQL = f"""{_STORED}
SELECT route, row_key, measurement, ts, value FROM routed WHERE row_key >= cursor"""

FEED_ROWS_SQL = f"""{_STORED}
SELECT route, row_key, measurement, ts, value FROM routed WHERE kept"""

ADVANCED_CURSORS_SQL = f"""{_STORED},
scans AS (
  SELECT route, count(*) AS scanned, count(*) FILTER (WHERE kept) AS delivered, max(row_key) AS last_key
  FROM routed WHERE row_key >= cursor GROUP BY route
)
SELECT r.route, r.cursor AS old_cursor, coalesce(s.last_key || '0', r.cursor) AS new_cursor,
  coalesce(s.scanned, 0) AS scanned, coalesce(s.delivered, 0) AS delivered
FROM routes r LEFT JOIN scans s ON s.route = r.route"""

# Cell export ------------------------------------------------------------------------

IMPORTED_CELLS_SQL = f"""
WITH newest AS (
  SELECT store, row_key, qualifier, cell FROM (
    SELECT *, row_number() OVER (PARTITION BY store, row_key, qualifier ORDER BY version_ms DESC) AS rn
    FROM store_cells WHERE qualifier IN ('cf:sensor', 'cf:value', 'cf:datetime')) WHERE rn = 1
),
keys AS (SELECT store, row_key, count(DISTINCT version_ms) AS versions FROM store_cells GROUP BY store, row_key),
folded AS (
  SELECT k.store, k.row_key, k.versions,
    trim((SELECT cell FROM newest n WHERE n.store = k.store AND n.row_key = k.row_key AND n.qualifier = 'cf:sensor'), {_WS}) AS s,
    trim((SELECT cell FROM newest n WHERE n.store = k.store AND n.row_key = k.row_key AND n.qualifier = 'cf:value'), {_WS}) AS v,
    trim((SELECT cell FROM newest n WHERE n.store = k.store AND n.row_key = k.row_key AND n.qualifier = 'cf:datetime'), {_WS}) AS d
  FROM keys k
)
SELECT store, row_key, s AS measurement,
  CASE WHEN regexp_full_match(v, {_NUMBER}) THEN TRY_CAST(v AS DOUBLE) END AS value,
  CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(d, '%Y-%m-%d %H:%M') END AS ts,
  versions
FROM folded"""

LATEST_DATETIMES_SQL = f"""
WITH stores(store) AS (VALUES ('rawData'), ('aggregatedData'), ('lateData')),
latest AS (
  SELECT store, max(trim(cell, {_WS})) AS latest FROM store_cells WHERE qualifier = 'cf:datetime' GROUP BY store
)
SELECT s.store, coalesce(l.latest, '1000-01-01 00:00') AS latest FROM stores s LEFT JOIN latest l ON l.store = s.store"""

# Received feed messages -----------------------------------------------------------------

TYPED_FEED_CTE = f"""
valid AS (
  SELECT route, received, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS doc
  FROM feed_messages
),
docs AS (
  SELECT route, received, doc AS payload, coalesce(json_type(doc) = 'OBJECT', false) AS parsed FROM valid
),
typed AS (
  SELECT route, timezone('UTC', received) AS received,
    CASE WHEN parsed AND json_type(payload, '$.measurement') = 'VARCHAR'
         THEN trim(json_extract_string(payload, '$.measurement'), {_WS}) END AS measurement,
    CASE WHEN parsed AND json_type(payload, '$.value') = 'VARCHAR'
           AND regexp_full_match(trim(json_extract_string(payload, '$.value'), {_WS}), {_NUMBER})
         THEN TRY_CAST(trim(json_extract_string(payload, '$.value'), {_WS}) AS DOUBLE)
         WHEN parsed AND json_type(payload, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(payload, '$.value') AS DOUBLE) END AS value,
    CASE WHEN parsed AND json_type(payload, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(trim(json_extract_string(payload, '$.timestamp'), {_WS}), {_TIME})
         THEN try_strptime(left(trim(json_extract_string(payload, '$.timestamp'), {_WS}), 16), '%Y-%m-%d %H:%M') END AS ts,
    parsed
  FROM docs
),
january AS (
  SELECT * FROM typed WHERE ts BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-01-31 23:59:00'
),
stack AS (
  SELECT c.site_id, t.measurement, t.ts, t.value,
    sum(t.value) OVER (PARTITION BY c.site_id, t.ts ORDER BY t.measurement
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked
  FROM typed t JOIN meter_catalog c ON c.sensor = t.measurement
  WHERE t.route = 'live/miac' AND c.local_name IN ('MiAC1', 'MiAC2') AND t.ts IS NOT NULL AND t.value IS NOT NULL
)"""

TYPED_FEED_SQL = f"WITH {TYPED_FEED_CTE} SELECT route, received, measurement, value, ts, parsed FROM typed"

SITE_FEED_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT route, received, measurement, value, ts FROM typed
WHERE measurement IN (SELECT c.sensor FROM meter_catalog c JOIN sites s ON s.site_id = c.site_id
                      WHERE s.site_code = 'B000000')"""

PERIOD_FEED_SQL = f"WITH {TYPED_FEED_CTE} SELECT route, received, measurement, value, ts FROM january"

DAY_SERIES_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT route, measurement, CAST(ts AS DATE) AS day, count(*) AS n,
  list({{'ts': ts, 'value': value}} ORDER BY ts, value) AS points
FROM typed WHERE measurement IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY route, measurement, CAST(ts AS DATE)"""

STACKED_MIAC_SQL = f"WITH {TYPED_FEED_CTE} SELECT site_id, measurement, ts, value, stacked FROM stack"

FEED_TOTALS_SQL = f"WITH {TYPED_FEED_CTE} SELECT route, count(*) AS rows, sum(value) AS total FROM typed GROUP BY route"

HVAC1_TABLE_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, ts, value FROM typed
WHERE route = 'live/hvac' AND measurement IN (SELECT sensor FROM meter_catalog WHERE local_name = 'HVAC1')"""

ETOT_CHART_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, ts, value FROM january
WHERE route = 'live/meters' AND value IS NOT NULL
  AND measurement IN (SELECT sensor FROM meter_catalog WHERE local_name = 'Etot')"""

TEMPERATURE_MEAN_SERIES_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, count(*) AS n, list({{'ts': ts, 'value': value}} ORDER BY ts, value) AS points
FROM january
WHERE route = 'metrics/all' AND value IS NOT NULL
  AND measurement IN (SELECT 'AggDay[' || sensor || ']' FROM meter_catalog WHERE local_name IN ('TH1', 'TH2'))
GROUP BY measurement"""

MIAC_STACKED_SERIES_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, count(*) AS n, list({{'ts': ts, 'stacked': stacked}} ORDER BY ts, stacked) AS points
FROM stack WHERE ts BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-01-31 23:59:00'
GROUP BY measurement"""

TEMPERATURE_SERIES_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, count(*) AS n, list({{'ts': ts, 'value': value}} ORDER BY ts, value) AS points
FROM january WHERE route = 'live/temperature' AND measurement IS NOT NULL AND value IS NOT NULL
GROUP BY measurement"""

LATE_EVENTS_TABLE_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT measurement, ts, value, received FROM typed WHERE route = 'late/all'"""

CONTINUOUS_FEEDS_SQL = f"""WITH stored_log AS ({STORED_LOG_SQL})
SELECT r.route, s.row_key, s.version, s.sensor AS measurement, s.ts, s.value
FROM stored_log s JOIN feed_routes r ON r.store = s.store
LEFT JOIN meter_catalog c ON c.sensor = s.sensor
WHERE r.local_names IS NULL OR coalesce(list_contains(r.local_names, c.local_name), false)"""

LATENESS_BY_SITE_SQL = f"""WITH {PARSED_CTE},
held AS (
  SELECT *, EXISTS (SELECT 1 FROM gateway_outages o WHERE o.site_id = r.site_id AND o.down_from <= r.ts
                    AND r.ts < o.down_until AND o.drained >= r.arrival) AS held
  FROM classified r
)
SELECT site_id, day_end, count(*) AS readings, count(*) FILTER (is_late) AS late,
  count(*) FILTER (is_late) / count(*) AS late_share, count(*) FILTER (held) AS held_back,
  count(*) FILTER (held AND is_late) AS late_held_back
FROM held GROUP BY site_id, day_end"""

LATENESS_BY_DELAY_SQL = f"""WITH {PARSED_CTE},
progress AS (
  SELECT family, day_end, max(ts) OVER (PARTITION BY family ORDER BY arrival, partition_id, record_offset, topic
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM catalogued
),
flags AS (
  SELECT family, delay_days, coalesce(seen >= day_end + to_days(delay_days) + INTERVAL 1 MINUTE, false) AS is_late
  FROM progress, (SELECT unnest(range(15))::INTEGER AS delay_days)
)
SELECT family, delay_days, count(*) AS readings, count(*) FILTER (is_late) AS late,
  count(*) FILTER (is_late) / count(*) AS late_share
FROM flags GROUP BY family, delay_days"""

SILENT_PERIODS_SQL = f"""WITH {PARSED_CTE},
progress AS (SELECT family, max(ts) AS max_ts FROM catalogued GROUP BY family),
minutes AS (SELECT DISTINCT sensor, ts FROM catalogued),
pairs AS (SELECT sensor, ts AS last_ts, lead(ts) OVER (PARTITION BY sensor ORDER BY ts) AS next_ts FROM minutes)
SELECT c.sensor, last_ts, next_ts, date_diff('minute', last_ts, coalesce(next_ts, max_ts)) AS minutes
FROM meter_catalog c LEFT JOIN pairs p ON p.sensor = c.sensor LEFT JOIN progress f ON f.family = c.family
WHERE cadence_min > 0
  AND (last_ts IS NULL OR date_diff('minute', last_ts, coalesce(next_ts, max_ts)) > cadence_min)"""

# The daily report with late readings counted in.
_RESTATED_CTE = METRICS_CTE.replace("WHERE NOT is_late", "")

RESTATED_DAYS_SQL = f"""WITH restated AS (WITH {_RESTATED_CTE} {_METRIC_SELECT}),
{PARSED_CTE},
progress AS (SELECT family, max(ts) AS max_ts FROM catalogued GROUP BY family)
SELECT r.metric, r.sensor, r.day_end, p.value AS published, r.value AS restated
FROM restated r JOIN meter_catalog c ON c.sensor = r.sensor JOIN progress f ON f.family = c.family
LEFT JOIN ({DAILY_REPORT_SQL}) p ON p.metric = r.metric AND p.sensor = r.sensor AND p.day_end = r.day_end
WHERE f.max_ts >= r.day_end + INTERVAL 2 DAY + INTERVAL 1 MINUTE"""

SITE_PROFILES_SQL = f"""WITH {METRICS_CTE},
profile AS (
  SELECT c.site_id, r.day_end,
    avg(value) FILTER (metric = 'AggDay' AND family = 'temperature' AND kind = 'gauge') AS mean_temperature,
    sum(value) FILTER (metric = 'AggDayDiff' AND family = 'energy') AS energy,
    sum(value) FILTER (metric = 'AggDayRest' AND family = 'energy') AS energy_unmetered,
    sum(value) FILTER (metric = 'AggDayDiff' AND family = 'water') AS water,
    sum(value) FILTER (metric = 'AggDayRest' AND family = 'water') AS water_unmetered,
    sum(value) FILTER (metric = 'AggDayMov') AS motion
  FROM report r JOIN meter_catalog c ON c.sensor = r.sensor GROUP BY c.site_id, r.day_end
)
SELECT p.site_id, day_end, site_name, mean_temperature, energy, energy_unmetered, water, water_unmetered, motion,
  CASE WHEN floor_area_m2 > 0 THEN energy / floor_area_m2 END AS energy_per_m2
FROM profile p LEFT JOIN sites s ON s.site_id = p.site_id"""

MERGED_STORE_SQL = f"""WITH closings AS ({DAY_CLOSINGS_SQL}),
new_versions AS (
  SELECT 'raw' AS store, row_key, value, arrival AS written, partition_id, record_offset FROM ({RAW_LOG_SQL})
  UNION ALL
  SELECT 'late', row_key, value, arrival, partition_id, record_offset FROM ({LATE_LOG_SQL})
  UNION ALL
  SELECT 'aggregated', a.row_key, a.value, d.close_arrival, 0, 0
  FROM ({AGGREGATED_LOG_SQL}) a
  JOIN meter_catalog m ON m.sensor = regexp_extract(a.label, '\\[(.*)\\]$', 1)
  JOIN closings d ON d.family = m.family AND d.day_end = a.day_end
),
old_versions AS (
  SELECT CASE store WHEN 'rawData' THEN 'raw' WHEN 'lateData' THEN 'late' ELSE 'aggregated' END AS store, row_key,
    CASE WHEN regexp_full_match(trim(cell, {_WS}), {_NUMBER}) THEN TRY_CAST(trim(cell, {_WS}) AS DOUBLE) END AS value,
    epoch_ms(version_ms) AS written
  FROM store_cells WHERE qualifier = 'cf:value' AND store IN ('rawData', 'aggregatedData', 'lateData')
),
both_stores AS (
  SELECT *, 'new' AS origin FROM new_versions
  UNION ALL
  SELECT store, row_key, value, written, 0, 0, 'old' FROM old_versions
)
SELECT store, row_key, version_rank, value, written, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY store, row_key
    ORDER BY written DESC, origin, partition_id DESC, record_offset DESC, value DESC NULLS LAST) AS version_rank
  FROM both_stores)
WHERE version_rank <= 4"""

_WRITTEN = f"""closings AS ({DAY_CLOSINGS_SQL}),
nights AS (
  SELECT i AS visit, TIMESTAMP '2020-01-01' + to_days(CAST(i AS INT)) AS seen FROM range(1, 32) t(i)
  UNION ALL SELECT 32, TIMESTAMP '9999-01-01'
),
versions AS (
  SELECT 'raw' AS store, row_key, sensor, ts, value, arrival AS written, partition_id, record_offset FROM ({RAW_LOG_SQL})
  UNION ALL
  SELECT 'late', row_key, sensor, ts, value, arrival, partition_id, record_offset FROM ({LATE_LOG_SQL})
  UNION ALL
  SELECT 'aggregated', a.row_key, a.label, a.day_end, a.value, d.close_arrival, 0, 0
  FROM ({AGGREGATED_LOG_SQL}) a
  JOIN meter_catalog m ON m.sensor = regexp_extract(a.label, '\\[(.*)\\]$', 1)
  JOIN closings d ON d.family = m.family AND d.day_end = a.day_end
),
seen AS (
  SELECT *, (SELECT min(visit) FROM nights WHERE nights.seen >= versions.written) AS visit FROM versions
),
nightly AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY store, row_key, visit ORDER BY written DESC, partition_id DESC, record_offset DESC) = 1
)"""

POLLED_FEEDS_SQL = f"""WITH {_WRITTEN},
first_seen AS (SELECT * FROM nightly QUALIFY row_number() OVER (PARTITION BY store, row_key ORDER BY visit) = 1),
tops AS (
  SELECT r.route, r.local_names, r.store, n.visit, coalesce(r.cursor, '0000000000') AS begin,
    (SELECT max(row_key) FROM first_seen f WHERE f.store = r.store AND f.visit < n.visit) AS top
  FROM feed_routes r CROSS JOIN nights n
)
SELECT t.route, f.row_key, CAST(f.visit AS INT) AS poll, f.sensor AS measurement, f.ts, f.value
FROM first_seen f
JOIN tops t ON t.store = f.store AND t.visit = f.visit
LEFT JOIN meter_catalog c ON c.sensor = f.sensor
WHERE f.row_key >= CASE WHEN t.top >= t.begin THEN t.top || '0' ELSE t.begin END
  AND (t.local_names IS NULL OR coalesce(list_contains(t.local_names, c.local_name), false))"""

NIGHTLY_CHANGES_SQL = f"""WITH {_WRITTEN}
SELECT CAST(visit AS INT) AS night, store, row_key, CASE WHEN known IS NULL THEN 'insert' ELSE 'update' END AS change, old_value, value AS new_value
FROM (SELECT *, lag(value) OVER by_key AS old_value, lag(visit) OVER by_key AS known FROM nightly
      WINDOW by_key AS (PARTITION BY store, row_key ORDER BY visit))
WHERE known IS NULL OR value IS DISTINCT FROM old_value"""

OWN_AGGREGATES_SQL = f"""WITH {METRICS_CTE}, {_CLOSED_REPORT},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, day_end ORDER BY value) AS place, count(*) OVER (PARTITION BY sensor, day_end) AS n
  FROM accepted WHERE family IN ('temperature', 'energy') AND kind <> 'cumulative'
),
own AS (
  SELECT sensor, day_end, CASE WHEN family = 'energy' THEN median(value)
    ELSE avg(value) FILTER (place > n // 10 AND place <= n - n // 10) END AS value
  FROM ordered GROUP BY sensor, day_end, family
)
SELECT r.metric, r.sensor, r.label, r.day_end, CASE WHEN r.metric = 'AggDay' THEN coalesce(o.value, r.value) ELSE r.value END AS value
FROM closed_report r JOIN meter_catalog c ON c.sensor = r.sensor
LEFT JOIN own o ON o.sensor = r.sensor AND o.day_end = r.day_end
WHERE NOT (r.metric = 'AggDayRest' AND c.family = 'energy')"""

BILLED_CONSUMPTION_SQL = f"""WITH {PARSED_CTE},
counters AS (
  SELECT sensor, day_end, value AS counter FROM catalogued JOIN parsed USING (topic, partition_id, record_offset, sensor)
  WHERE kind = 'cumulative' AND error IS NULL AND day_end >= TIMESTAMP '2020-01-01'
  QUALIFY row_number() OVER (PARTITION BY sensor, day_end
    ORDER BY ts DESC, catalogued.arrival DESC, partition_id DESC, record_offset DESC) = 1
),
days AS (
  SELECT sensor, unnest(generate_series(min(day_end) + INTERVAL 1 DAY, max(day_end), INTERVAL 1 DAY)) AS day_end
  FROM counters GROUP BY sensor
),
periods AS (
  SELECT d.sensor, d.day_end,
    (SELECT max(c.day_end) FROM counters c WHERE c.sensor = d.sensor AND c.day_end < d.day_end) AS from_day,
    (SELECT min(c.day_end) FROM counters c WHERE c.sensor = d.sensor AND c.day_end >= d.day_end) AS to_day
  FROM days d
)
SELECT p.sensor, p.day_end,
  CASE WHEN b.counter < a.counter THEN b.counter ELSE b.counter - a.counter END / date_diff('day', from_day, to_day) AS consumption,
  b.counter < a.counter OR date_diff('day', from_day, to_day) > 1 AS estimated
FROM periods p
JOIN counters a ON a.sensor = p.sensor AND a.day_end = from_day
JOIN counters b ON b.sensor = p.sensor AND b.day_end = to_day"""

UNATTENDED_ENERGY_SQL = f"""WITH {PARSED_CTE},
motion AS (SELECT DISTINCT site_id, ts FROM catalogued WHERE kind = 'event'),
energy AS (
  SELECT e.site_id, e.day_end, e.value, coalesce(m.ts > e.ts - INTERVAL 60 MINUTE, false) AS attended
  FROM (SELECT * FROM accepted WHERE kind = 'interval' AND family = 'energy' AND day_end > TIMESTAMP '2020-01-01') e
  ASOF LEFT JOIN motion m ON m.site_id = e.site_id AND m.ts <= e.ts
  WHERE e.site_id IN (SELECT site_id FROM motion)
),
days AS (
  SELECT site_id, day_end, sum(value) AS energy, coalesce(sum(value) FILTER (NOT attended), 0) AS unattended
  FROM energy GROUP BY site_id, day_end
)
SELECT *, CASE WHEN energy <> 0 THEN unattended / energy END AS unattended_share FROM days"""

UNUSUAL_VALUES_SQL = f"""WITH {PARSED_CTE},
good AS (
  SELECT topic, partition_id, record_offset, sensor, ts, value, hour(ts) AS hour
  FROM catalogued JOIN parsed USING (topic, partition_id, record_offset, sensor)
  WHERE kind IN ('gauge', 'interval') AND error IS NULL
),
centred AS (SELECT *, median(value) OVER (PARTITION BY sensor, hour) AS usual FROM good),
spreads AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY sensor, hour) AS spread FROM centred)
SELECT topic, partition_id, record_offset, sensor, ts, value, usual, spread
FROM spreads WHERE abs(value - usual) > 8 * spread"""

REPAIRED_READINGS_SQL = f"""WITH {PARSED_CTE},
respelled AS (
  SELECT *,
    CASE WHEN regexp_matches(f_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T') THEN replace(f_time, 'T', ' ')
         WHEN regexp_matches(f_time, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ')
         THEN f_time[7:10] || '-' || f_time[4:5] || '-' || f_time[1:2] || f_time[11:] END AS new_time,
    CASE WHEN len(string_split(f_value, ',')) = 2 THEN replace(f_value, ',', '.') END AS new_value
  FROM typed WHERE len(f) >= 3
),
named AS (
  SELECT r.*, EXISTS (SELECT 1 FROM meter_catalog c WHERE c.sensor = f_sensor) AS known,
    (SELECT CASE WHEN count(DISTINCT c.sensor) = 1 THEN min(c.sensor) END
     FROM meter_catalog c WHERE c.sensor ILIKE replace(replace(f_sensor, '_', '\\_'), '%', '\\%') ESCAPE '\\') AS other_name
  FROM respelled r
),
repaired AS (
  SELECT topic, partition_id, record_offset, CASE WHEN known THEN f_sensor ELSE other_name END AS sensor,
    CASE WHEN minute IS NOT NULL THEN minute
         WHEN regexp_full_match(new_time, {_TIME}) THEN try_strptime(left(new_time, 16), '%Y-%m-%d %H:%M') END AS ts,
    CASE WHEN number IS NOT NULL THEN number
         WHEN regexp_full_match(new_value, {_NUMBER}) THEN TRY_CAST(new_value AS DOUBLE) END AS value,
    NOT known AS renamed, minute IS NULL AS redated, number IS NULL AS revalued
  FROM named
)
SELECT * FROM repaired
WHERE (renamed OR redated OR revalued) AND sensor IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL"""
