"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The statements read the source tables as views under their own names
(``trip_records``, ``holiday_seed``, ``zone_lookup``, ...). Tests compare each
job with its statement; they are an independent statement of what the job
returns, written without any of the library's code.
"""

# One row per lineage key; copies under one key are equal.
_DISTINCT_TRIPS = """
distinct_trips AS (
  SELECT DISTINCT ON (file_name, file_row_number) * FROM trip_records
)"""


def _money(col: str, alias: str) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(20,2)) AS {alias}"


_TYPED_TRIPS = f"""
typed_trips AS (
  SELECT file_name, file_row_number,
    CAST(VendorID AS BIGINT) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    {_money('trip_distance', 'trip_distance')},
    CAST(RatecodeID AS BIGINT) AS rate_code_id,
    CASE upper(trim(store_and_fwd_flag)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS store_and_fwd_flag,
    CAST(PULocationID AS BIGINT) AS pickup_location_id,
    CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
    CAST(payment_type AS BIGINT) AS payment_type,
    {_money('fare_amount', 'fare_amount')},
    {_money('extra', 'extra')},
    {_money('mta_tax', 'mta_tax')},
    {_money('tip_amount', 'tip_amount')},
    {_money('tolls_amount', 'tolls_amount')},
    {_money('improvement_surcharge', 'improvement_surcharge')},
    {_money('total_amount', 'total_amount')},
    {_money('congestion_surcharge', 'congestion_surcharge')},
    {_money('Airport_fee', 'airport_fee')},
    CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
    TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '(\\d{{4}})-(\\d{{2}})', 1), '') AS INTEGER)
      AS file_year,
    TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '(\\d{{4}}-\\d{{2}})', 1), '') || '-01' AS DATE)
      AS file_month
  FROM distinct_trips
)"""

_RULES = """
ruled_trips AS (
  SELECT *,
    file_year IS NOT NULL AS ok_file,
    COALESCE(year(pickup_datetime) BETWEEN file_year - 1 AND file_year, false) AS ok_year,
    COALESCE(trip_distance > 0, false) AS ok_distance,
    COALESCE(passenger_count <> 0, false) AS ok_passengers,
    COALESCE(total_amount > 0, false) AS ok_total
  FROM typed_trips
)"""

_CURATED = """
curated AS (
  SELECT file_name, file_row_number, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee, load_timestamp,
    CAST(localtimestamp AS TIMESTAMP) AS update_timestamp
  FROM ruled_trips
  WHERE ok_file AND ok_year AND ok_distance AND ok_passengers AND ok_total
)"""

_CLEANED = """
cleaned AS (
  SELECT file_name, file_row_number, pickup_location_id AS zone_id,
    date_trunc('hour', pickup_datetime) AS pickup_hour,
    trip_distance, fare_amount, total_amount, load_timestamp, update_timestamp
  FROM curated
)"""

_FACT = """
counts AS (
  SELECT zone_id, pickup_hour AS pickup_datetime, count(*) AS trip_count, max(load_timestamp) AS load_timestamp
  FROM cleaned GROUP BY zone_id, pickup_hour
),
bounds AS (SELECT min(pickup_datetime) AS lo, max(pickup_datetime) AS hi FROM counts),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS pickup_datetime FROM bounds),
zones AS (SELECT DISTINCT zone_id FROM counts),
fact AS (
  SELECT z.zone_id, h.pickup_datetime, CAST(COALESCE(c.trip_count, 0) AS BIGINT) AS trip_count,
    c.load_timestamp, CAST(localtimestamp AS TIMESTAMP) AS update_timestamp
  FROM zones z CROSS JOIN hours h
  LEFT JOIN counts c ON c.zone_id IS NOT DISTINCT FROM z.zone_id AND c.pickup_datetime = h.pickup_datetime
)"""

_HOLIDAYS = """
holidays AS (
  SELECT CAST(try_strptime(holiday_date, '%Y/%m/%d') AS DATE) AS holiday_date, min(holiday_name) AS holiday_name
  FROM holiday_seed
  WHERE try_strptime(holiday_date, '%Y/%m/%d') IS NOT NULL
  GROUP BY 1
)"""


def _features(lag_fn: str, keep: str) -> str:
    return f"""
feat AS (
  SELECT f.zone_id, f.pickup_datetime, f.trip_count,
    CAST(hour(f.pickup_datetime) AS INTEGER) AS hour,
    CAST(dayofweek(f.pickup_datetime) AS INTEGER) AS dayofweek,
    CAST(dayofmonth(f.pickup_datetime) AS INTEGER) AS dayofmonth,
    CAST(month(f.pickup_datetime) AS INTEGER) AS month,
    CAST(quarter(f.pickup_datetime) AS INTEGER) AS quarter,
    CAST(year(f.pickup_datetime) AS INTEGER) AS year,
    CAST(dayofyear(f.pickup_datetime) AS INTEGER) AS dayofyear,
    CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
    {lag_fn}(f.trip_count, 1) OVER w AS lag_1,
    {lag_fn}(f.trip_count, 24) OVER w AS lag_24,
    {lag_fn}(f.trip_count, 168) OVER w AS lag_168,
    avg(f.trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_avg_24h,
    avg(f.trip_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_avg_7d,
    stddev_samp(f.trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24h
  FROM fact f LEFT JOIN holidays h ON CAST(f.pickup_datetime AS DATE) = h.holiday_date
  WINDOW w AS (PARTITION BY f.zone_id ORDER BY f.pickup_datetime)
),
features AS (SELECT * FROM feat WHERE {keep})"""


_BASE = ",".join([_DISTINCT_TRIPS, _TYPED_TRIPS, _RULES, _CURATED, _CLEANED])
_PANEL = ",".join([_BASE, _FACT])
_FEATURES = ",".join([_PANEL, _HOLIDAYS, _features("lag", "lag_168 IS NOT NULL")])


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes + "\n" + body


FLATTEN_TRIPS_SQL = _with(_BASE, "SELECT * FROM curated")

CLEAN_TRIPS_SQL = _with(_BASE, "SELECT * FROM cleaned")

QUARANTINE_INVALID_TRIPS_SQL = _with(",".join([_DISTINCT_TRIPS, _TYPED_TRIPS, _RULES]), """
SELECT file_name, file_row_number,
  CASE WHEN NOT ok_file THEN 'file_month' WHEN NOT ok_year THEN 'pickup_year'
       WHEN NOT ok_distance THEN 'distance' WHEN NOT ok_passengers THEN 'passengers'
       WHEN NOT ok_total THEN 'total' END AS reason
FROM ruled_trips
WHERE NOT (ok_file AND ok_year AND ok_distance AND ok_passengers AND ok_total)""")

VALIDITY_COUNTS_SQL = _with(",".join([_DISTINCT_TRIPS, _TYPED_TRIPS, _RULES]), """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE ok_distance) AS distance_ok,
  count(*) FILTER (WHERE ok_passengers) AS passengers_ok,
  count(*) FILTER (WHERE ok_total) AS total_ok,
  count(*) FILTER (WHERE ok_file AND ok_year) AS year_ok,
  count(*) FILTER (WHERE ok_file AND ok_year AND ok_distance AND ok_passengers AND ok_total) AS valid_rows
FROM ruled_trips""")

CURATE_HOLIDAYS_SQL = _with(_HOLIDAYS, "SELECT holiday_date, holiday_name FROM holidays")

LOAD_ZONE_LOOKUP_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM zone_lookup"""

FACT_TRIP_HOURLY_SQL = _with(_PANEL, "SELECT * FROM fact")

HOURLY_FEATURES_SQL = _with(_FEATURES, "SELECT * FROM features")

TRAINING_VIEW_SQL = _with(_FEATURES, """
SELECT zone_id, hour, dayofweek, dayofmonth, month, quarter, year, dayofyear, is_holiday,
  lag_1, lag_24, lag_168, rolling_avg_24h, rolling_avg_7d, rolling_std_24h, pickup_datetime, trip_count
FROM features WHERE rolling_std_24h IS NOT NULL""")

AS_WRITTEN_FEATURES_SQL = _with(",".join([_PANEL, _HOLIDAYS, _features("lead", "lag_168 IS NOT NULL")]),
                                "SELECT * FROM features")

STRICT_ROLLING_FEATURES_SQL = _with(_PANEL, """
SELECT zone_id, pickup_datetime, trip_count,
  CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
       THEN avg(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_avg_24h,
  CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) = 168
       THEN avg(trip_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS rolling_avg_7d,
  CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
       THEN stddev_samp(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_std_24h
FROM fact
WINDOW w AS (PARTITION BY zone_id ORDER BY pickup_datetime)""")

DEMAND_DIFFERENCES_SQL = _with(_PANEL + """,
d1 AS (
  SELECT zone_id, pickup_datetime, trip_count,
    trip_count - lag(trip_count) OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS diff_1
  FROM fact
)""", """
SELECT zone_id, pickup_datetime, trip_count, diff_1,
  diff_1 - lag(diff_1) OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS diff_2
FROM d1""")

_SOURCE_FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]

NULL_FIELD_PROBE_SQL = _with(_DISTINCT_TRIPS, "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS null_rows FROM distinct_trips"
    for f in _SOURCE_FIELDS))

FILE_QUALITY_REPORT_SQL = _with(",".join([_DISTINCT_TRIPS, _TYPED_TRIPS, _RULES]) + """,
copies AS (SELECT file_name, file_row_number, count(*) AS copies FROM trip_records GROUP BY 1, 2)""", """
SELECT r.file_name,
  count(*) AS rows,
  CAST(sum(c.copies) - count(*) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE ok_file AND ok_year AND ok_distance AND ok_passengers AND ok_total) AS valid_rows,
  CASE WHEN max(file_month) IS NOT NULL
       THEN count(*) FILTER (WHERE pickup_datetime < CAST(file_month AS TIMESTAMP)) END AS late_rows,
  min(pickup_datetime) AS min_pickup,
  max(pickup_datetime) AS max_pickup,
  max(load_timestamp) AS load_timestamp
FROM ruled_trips r JOIN copies c ON c.file_name = r.file_name AND c.file_row_number = r.file_row_number
GROUP BY r.file_name""")

REPEATED_TRIP_ROWS_SQL = """
SELECT file_name, file_row_number, count(*) AS copies
FROM trip_records GROUP BY file_name, file_row_number HAVING count(*) > 1"""

HOLIDAY_TRIPS_SQL = _with(",".join([_BASE, _HOLIDAYS]), """
SELECT c.file_name, c.file_row_number, c.pickup_datetime, c.pickup_location_id AS zone_id,
  h.holiday_date, h.holiday_name
FROM curated c JOIN holidays h ON CAST(c.pickup_datetime AS DATE) = h.holiday_date""")

HOURLY_REVENUE_SQL = _with(",".join([_BASE, _HOLIDAYS]) + """,
agg AS (
  SELECT zone_id, pickup_hour, count(*) AS trip_count, avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
    sum(total_amount) AS total_revenue
  FROM cleaned GROUP BY zone_id, pickup_hour
)""", """
SELECT a.zone_id, a.pickup_hour, a.trip_count, a.avg_fare, a.total_revenue,
  CAST(hour(a.pickup_hour) AS INTEGER) AS hour, CAST(dayofweek(a.pickup_hour) AS INTEGER) AS dayofweek,
  CAST(dayofmonth(a.pickup_hour) AS INTEGER) AS dayofmonth, CAST(month(a.pickup_hour) AS INTEGER) AS month,
  CAST(quarter(a.pickup_hour) AS INTEGER) AS quarter,
  CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
FROM agg a LEFT JOIN holidays h ON CAST(a.pickup_hour AS DATE) = h.holiday_date""")

ROWS_PER_ZONE_SQL = _with(_BASE, """
SELECT zone_id, count(*) AS trips,
  CAST(row_number() OVER (ORDER BY count(*) DESC, zone_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM cleaned GROUP BY zone_id""")

DISTINCT_HOURS_PER_ZONE_SQL = _with(_BASE, """
SELECT zone_id, count(DISTINCT pickup_hour) AS hours FROM cleaned GROUP BY zone_id
UNION ALL
SELECT NULL AS zone_id, count(DISTINCT pickup_hour) AS hours FROM cleaned""")

REVISED_ZONE_HOURS_SQL = _with(_BASE, """
SELECT zone_id, pickup_hour, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
  count(DISTINCT load_timestamp) AS loads, count(*) AS trip_count
FROM cleaned GROUP BY zone_id, pickup_hour HAVING count(DISTINCT load_timestamp) > 1""")

COVERAGE_SUMMARY_SQL = _with(_PANEL, """
SELECT min(pickup_datetime) AS first_hour, max(pickup_datetime) AS last_hour,
  count(DISTINCT pickup_datetime) AS hours, count(DISTINCT zone_id) AS zones, count(*) AS rows,
  CAST(sum(trip_count) AS BIGINT) AS trips
FROM fact""")

DEMAND_STATS_SQL = _with(_PANEL, """
SELECT zone_id, min(trip_count) AS min_count, max(trip_count) AS max_count,
  avg(trip_count) AS mean_count, stddev_samp(trip_count) AS std_count
FROM fact GROUP BY ROLLUP (zone_id)""")

HOUR_OF_DAY_PROFILE_SQL = _with(_PANEL, """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, avg(trip_count) AS mean_count, count(*) AS rows
FROM fact GROUP BY 1""")

DAY_OF_WEEK_PROFILE_SQL = _with(_PANEL, """
SELECT CAST(dayofweek(pickup_datetime) AS INTEGER) AS dayofweek, avg(trip_count) AS mean_count, count(*) AS rows
FROM fact GROUP BY 1""")

GAP_CELLS_SQL = _with(_PANEL, """
SELECT zone_id, count(*) AS cells, count(*) FILTER (WHERE trip_count = 0) AS zero_cells,
  count(*) - count(*) FILTER (WHERE trip_count = 0) AS observed_cells
FROM fact GROUP BY ROLLUP (zone_id)""")

HOLIDAY_DEMAND_LIFT_SQL = _with(",".join([_PANEL, _HOLIDAYS]) + """,
flagged AS (
  SELECT f.zone_id, f.trip_count, h.holiday_date IS NOT NULL AS hol
  FROM fact f LEFT JOIN holidays h ON CAST(f.pickup_datetime AS DATE) = h.holiday_date
),
agg AS (
  SELECT zone_id, avg(trip_count) FILTER (WHERE hol) AS holiday_mean,
    avg(trip_count) FILTER (WHERE NOT hol) AS other_mean, count(*) FILTER (WHERE hol) AS holiday_hours
  FROM flagged GROUP BY zone_id
)""", """
SELECT zone_id, holiday_mean, other_mean,
  CASE WHEN other_mean <> 0 THEN holiday_mean / other_mean END AS lift, holiday_hours
FROM agg""")

_NAIVE = """,
last_hour AS (SELECT max(pickup_datetime) AS hi FROM fact),
grid AS (
  SELECT z.zone_id, CAST(s.step AS INTEGER) AS step, l.hi + to_hours(s.step) AS pickup_datetime
  FROM (SELECT DISTINCT zone_id FROM fact) z CROSS JOIN range(1, 169) s(step) CROSS JOIN last_hour l
),
naive AS (
  SELECT g.zone_id, g.step, g.pickup_datetime, f.trip_count AS predicted
  FROM grid g LEFT JOIN fact f
    ON f.zone_id IS NOT DISTINCT FROM g.zone_id AND f.pickup_datetime = g.pickup_datetime - INTERVAL 168 HOUR
),
view AS (
  SELECT n.zone_id, z.Zone AS zone_name, z.Borough AS borough, n.pickup_datetime AS datetime,
    CAST(n.predicted AS BIGINT) AS predicted_demand
  FROM naive n JOIN zone_lookup z ON n.zone_id = z.LocationID
),
zone_demand AS (
  SELECT zone_id, any_value(zone_name) AS zone_name, avg(predicted_demand) AS mean_demand
  FROM view GROUP BY zone_id
)"""

FORECAST_SEED_STATE_SQL = _with(_PANEL + """,
tail AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime DESC) AS back FROM fact
)""", """
SELECT zone_id, max(pickup_datetime) AS last_hour, list(trip_count ORDER BY pickup_datetime) AS history,
  CAST(count(*) AS INTEGER) AS n
FROM tail WHERE back <= 168 GROUP BY zone_id""")

FIRST_HOURS_PER_ZONE_SQL = _with(_PANEL + """,
numbered AS (
  SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS INTEGER) AS position,
    pickup_datetime, trip_count
  FROM fact
)""", "SELECT * FROM numbered WHERE position <= 24")

FUTURE_HOUR_GRID_SQL = _with(_PANEL + _NAIVE, "SELECT zone_id, step, pickup_datetime FROM grid")

SEASONAL_NAIVE_FORECAST_SQL = _with(_PANEL + _NAIVE, "SELECT zone_id, step, pickup_datetime, predicted FROM naive")

HISTORY_WITH_FORECAST_SQL = _with(_PANEL + _NAIVE, """
SELECT zone_id, pickup_datetime, trip_count, CAST(NULL AS DOUBLE) AS predicted, false AS is_forecast FROM fact
UNION ALL
SELECT zone_id, pickup_datetime, NULL AS trip_count, CAST(predicted AS DOUBLE) AS predicted, true AS is_forecast
FROM naive""")

# The blend fed back through a recursive CTE, 24 steps per level.
RECURSIVE_BASELINE_FORECAST_SQL = "WITH RECURSIVE " + _PANEL + _NAIVE + """,
blend(zone_id, step, predicted) AS (
  SELECT g.zone_id, g.step, (a24.trip_count + a168.trip_count) / 2.0
  FROM grid g
  JOIN fact a24 ON a24.zone_id IS NOT DISTINCT FROM g.zone_id AND a24.pickup_datetime = g.pickup_datetime - INTERVAL 24 HOUR
  JOIN fact a168 ON a168.zone_id IS NOT DISTINCT FROM g.zone_id AND a168.pickup_datetime = g.pickup_datetime - INTERVAL 168 HOUR
  WHERE g.step <= 24
  UNION ALL
  SELECT b.zone_id, b.step + 24, (b.predicted + a168.trip_count) / 2.0
  FROM blend b CROSS JOIN last_hour l
  JOIN fact a168 ON a168.zone_id IS NOT DISTINCT FROM b.zone_id
    AND a168.pickup_datetime = l.hi + to_hours(b.step + 24) - INTERVAL 168 HOUR
  WHERE b.step + 24 <= 168
)
SELECT b.zone_id, CAST(b.step AS INTEGER) AS step, l.hi + to_hours(b.step) AS pickup_datetime, b.predicted
FROM blend b CROSS JOIN last_hour l"""

DASHBOARD_FILTER_SQL = _with(_PANEL + _NAIVE, """
SELECT * FROM view
WHERE borough IN ('Northgate', 'Bayview')
  AND CAST(datetime AS DATE) BETWEEN DATE '2024-07-02' AND DATE '2024-07-04'""")

ZONE_DEMAND_SQL = _with(_PANEL + _NAIVE, "SELECT * FROM zone_demand")

BOROUGH_DEMAND_SQL = _with(_PANEL + _NAIVE, """
SELECT borough, CAST(sum(predicted_demand) AS BIGINT) AS total_demand, count(DISTINCT zone_id) AS zones
FROM view GROUP BY borough""")

TOP_ZONES_SQL = _with(_PANEL + _NAIVE + """,
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_demand DESC, zone_id) AS INTEGER) AS rank, zone_id, zone_name, mean_demand
  FROM zone_demand
)""", "SELECT * FROM ranked WHERE rank <= 10")

DASHBOARD_DOMAINS_SQL = _with(_PANEL + _NAIVE, """
SELECT list_sort(list(DISTINCT zone_name) FILTER (WHERE zone_name IS NOT NULL)) AS zone_names,
  list_sort(list(DISTINCT borough) FILTER (WHERE borough IS NOT NULL)) AS boroughs,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM view""")

ZONE_MAP_DEMAND_SQL = _with(_PANEL + _NAIVE + """,
shapes AS (
  SELECT TRY_CAST(regexp_replace(properties.locationid, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS zone_id,
    json_extract_string(geometry, '$.type') AS geometry_type, geometry
  FROM zone_shapes
)""", """
SELECT d.zone_id, d.zone_name, d.mean_demand, s.geometry_type, s.geometry
FROM zone_demand d JOIN shapes s ON s.zone_id = d.zone_id""")

DASHBOARD_REQUESTS_BATCH_SQL = _with(_PANEL + _NAIVE, """
SELECT r.request_id, v.borough, count(*) AS hours, CAST(sum(v.predicted_demand) AS BIGINT) AS total_demand
FROM dashboard_requests r JOIN view v
  ON (len(COALESCE(r.zone_names, [])) = 0 OR list_contains(r.zone_names, v.zone_name))
 AND (len(COALESCE(r.boroughs, [])) = 0 OR list_contains(r.boroughs, v.borough))
 AND (r.start_date IS NULL OR CAST(v.datetime AS DATE) >= r.start_date)
 AND (r.end_date IS NULL OR CAST(v.datetime AS DATE) <= r.end_date)
GROUP BY r.request_id, v.borough""")

PENDING_TRIP_FILES_SQL = """
WITH monthly AS (
  SELECT path, TRY_CAST(regexp_extract(path, '_(\\d{4}-\\d{2})\\.parquet$', 1) || '-01' AS DATE) AS file_month,
    CAST(modification_time AS TIMESTAMP) AS modification_time
  FROM landing_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '_\\d{4}-\\d{2}\\.parquet$')
)
SELECT path, file_month, modification_time FROM monthly m
WHERE file_month <= date_trunc('month', DATE '2024-11-20' - INTERVAL 2 MONTH)
  AND NOT EXISTS (SELECT 1 FROM trip_records t WHERE t.file_name = m.path)
  AND NOT EXISTS (SELECT 1 FROM trip_payloads p WHERE p.file_name = m.path)"""


def _json_text(field: str) -> str:
    return f"CASE WHEN is_object THEN json_extract_string(data, '$.\"{field}\"') END"


_PAYLOAD_TEXT = """
distinct_payloads AS (
  SELECT DISTINCT ON (file_name, file_row_number) *,
    COALESCE(CASE WHEN json_valid(data) THEN json_type(data) END = 'OBJECT', false) AS is_object
  FROM trip_payloads
),
payload_text AS (
  SELECT file_name, file_row_number, load_timestamp,
""" + ",\n".join(
    f"    {_json_text(f)} AS {f}" for f in _SOURCE_FIELDS if f != "Airport_fee"
) + """,
    COALESCE(""" + _json_text("Airport_fee") + ", " + _json_text("airport_fee") + """) AS Airport_fee
  FROM distinct_payloads
)"""


def _code_text(col: str, alias: str) -> str:
    return f"CAST(TRY_CAST({col} AS DECIMAL(38,0)) AS BIGINT) AS {alias}"


def _money_text(col: str, alias: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(20,2)) AS {alias}"


_PAYLOAD_TYPED = f"""
typed_trips AS (
  SELECT file_name, file_row_number,
    {_code_text('VendorID', 'vendor_id')},
    TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    {_code_text('passenger_count', 'passenger_count')},
    {_money_text('trip_distance', 'trip_distance')},
    {_code_text('RatecodeID', 'rate_code_id')},
    CASE upper(trim(store_and_fwd_flag)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS store_and_fwd_flag,
    {_code_text('PULocationID', 'pickup_location_id')},
    {_code_text('DOLocationID', 'dropoff_location_id')},
    {_code_text('payment_type', 'payment_type')},
    {_money_text('fare_amount', 'fare_amount')},
    {_money_text('extra', 'extra')},
    {_money_text('mta_tax', 'mta_tax')},
    {_money_text('tip_amount', 'tip_amount')},
    {_money_text('tolls_amount', 'tolls_amount')},
    {_money_text('improvement_surcharge', 'improvement_surcharge')},
    {_money_text('total_amount', 'total_amount')},
    {_money_text('congestion_surcharge', 'congestion_surcharge')},
    {_money_text('Airport_fee', 'airport_fee')},
    CAST(load_timestamp AS TIMESTAMP) AS load_timestamp,
    TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '(\\d{{4}})-(\\d{{2}})', 1), '') AS INTEGER)
      AS file_year
  FROM payload_text
)"""

FLATTEN_PAYLOAD_TRIPS_SQL = _with(",".join([_PAYLOAD_TEXT, _PAYLOAD_TYPED, _RULES, _CURATED]),
                                  "SELECT * FROM curated")

PAYLOAD_FIELD_INVENTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (file_name, file_row_number) file_name, data,
    COALESCE(CASE WHEN json_valid(data) THEN json_type(data) END = 'OBJECT', false) AS is_object
  FROM trip_payloads
),
k AS (SELECT file_name, data, unnest(json_keys(data)) AS field FROM d WHERE is_object)
SELECT file_name, field, count(*) AS rows,
  count(*) FILTER (WHERE json_type(data, '$."' || field || '"') = 'NULL') AS null_rows
FROM k GROUP BY file_name, field
UNION ALL
SELECT file_name, NULL AS field, count(*) AS rows, 0 AS null_rows FROM d WHERE NOT is_object GROUP BY file_name"""

_ACF_LAGS = 50

ACF_SQL = _with(_PANEL + """,
centred AS (
  SELECT zone_id, pickup_datetime, trip_count - avg(trip_count) OVER (PARTITION BY zone_id) AS d,
    row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS t
  FROM fact
),
ss AS (SELECT zone_id, sum(d * d) AS ss FROM centred GROUP BY zone_id),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(1, """ + str(_ACF_LAGS + 1) + """) r(k)),
prods AS (
  SELECT a.zone_id, l.lag, sum(a.d * b.d) AS c
  FROM centred a CROSS JOIN lags l
  JOIN centred b ON b.zone_id IS NOT DISTINCT FROM a.zone_id AND b.t = a.t - l.lag
  GROUP BY a.zone_id, l.lag
)""", """
SELECT s.zone_id, l.lag, CASE WHEN s.ss <> 0 THEN COALESCE(p.c, 0) / s.ss END AS acf
FROM ss s CROSS JOIN lags l
LEFT JOIN prods p ON p.zone_id IS NOT DISTINCT FROM s.zone_id AND p.lag = l.lag""")


def _decomposition(y: str, multiplicative: bool) -> str:
    detrend = "y / trend" if multiplicative else "y - trend"
    centre = "raw_index / avg(raw_index) OVER (PARTITION BY zone_id)" if multiplicative \
        else "raw_index - avg(raw_index) OVER (PARTITION BY zone_id)"
    resid = "y / (trend * seasonal)" if multiplicative else "y - trend - seasonal"
    return _PANEL + f""",
base AS (
  SELECT zone_id, pickup_datetime, CAST({y} AS DOUBLE) AS y,
    CAST((row_number() OVER w - 1) % 168 AS INTEGER) AS position,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING) = 169 THEN
      (0.5 * lag({y}, 84) OVER w + 0.5 * lead({y}, 84) OVER w
       + sum({y}) OVER (w ROWS BETWEEN 83 PRECEDING AND 83 FOLLOWING)) / 168.0 END AS trend
  FROM fact
  WINDOW w AS (PARTITION BY zone_id ORDER BY pickup_datetime)
),
raw AS (SELECT zone_id, position, avg({detrend}) AS raw_index FROM base GROUP BY zone_id, position),
idx AS (SELECT zone_id, position, {centre} AS seasonal FROM raw),
decomposed AS (
  SELECT b.zone_id, b.pickup_datetime, b.trend, i.seasonal,
    CASE WHEN b.trend IS NOT NULL THEN {resid} END AS residual
  FROM base b LEFT JOIN idx i ON i.zone_id IS NOT DISTINCT FROM b.zone_id AND i.position = b.position
)"""


DECOMPOSE_ADDITIVE_SQL = _with(_decomposition("trip_count", False), "SELECT * FROM decomposed")

DECOMPOSE_MULTIPLICATIVE_SQL = _with(_decomposition("trip_count + 1", True), "SELECT * FROM decomposed")

SEASONAL_PROFILE_SQL = _with(_decomposition("trip_count", False), "SELECT zone_id, position, seasonal FROM idx")

EXPORT_HOURLY_CSV_SQL = _with(_PANEL, "SELECT zone_id, pickup_datetime, trip_count FROM fact")

READ_HOURLY_CSV_SQL = EXPORT_HOURLY_CSV_SQL

EXPORT_TRIPS_CSV_SQL = _with(_BASE, """
SELECT file_name, file_row_number, zone_id, pickup_hour, trip_distance, fare_amount, total_amount, load_timestamp
FROM cleaned""")

INGEST_NEW_TRIP_FILES_SQL = "SELECT DISTINCT ON (file_name, file_row_number) * FROM trip_records"

INGEST_PAYLOAD_FILES_SQL = """
SELECT data, file_name, file_row_number, load_timestamp
FROM (SELECT DISTINCT ON (file_name, file_row_number) * FROM trip_payloads)"""

STREAM_HOURLY_COUNTS_SQL = _with(_BASE, """
SELECT zone_id, pickup_hour AS pickup_datetime, count(*) AS trip_count, max(load_timestamp) AS last_load_timestamp
FROM cleaned GROUP BY zone_id, pickup_hour""")

REFRESH_LAYERS_SQL = HOURLY_FEATURES_SQL

ZONE_FLOWS_SQL = _with(_BASE, """
SELECT pickup_location_id AS pickup_zone_id, dropoff_location_id AS dropoff_zone_id, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS share, avg(trip_distance) AS mean_distance,
  avg(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60e6) FILTER (dropoff_datetime >= pickup_datetime) AS mean_minutes
FROM curated GROUP BY pickup_location_id, dropoff_location_id""")

ZONE_FLEET_BALANCE_SQL = _with(_BASE, """
SELECT zone_id, hour, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
  count(*) FILTER (NOT leaves) - count(*) FILTER (leaves) AS net
FROM (SELECT pickup_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS hour, true AS leaves FROM curated
  UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), false FROM curated)
WHERE hour IS NOT NULL GROUP BY zone_id, hour""")

# The eight earlier weeks are joined one by one; the limit is compared in whole numbers.
DEMAND_ANOMALIES_SQL = _with(_PANEL, """
SELECT f.zone_id, f.pickup_datetime, any_value(f.trip_count) AS trip_count, avg(e.trip_count) AS expected,
  stddev_samp(e.trip_count) AS deviation, any_value(f.trip_count) - avg(e.trip_count) AS excess
FROM fact f CROSS JOIN range(1, 9) w(k)
JOIN fact e ON e.zone_id IS NOT DISTINCT FROM f.zone_id AND e.pickup_datetime = f.pickup_datetime - to_hours(168 * k)
GROUP BY f.zone_id, f.pickup_datetime
HAVING count(*) = 8 AND 8 * any_value(f.trip_count) - sum(e.trip_count) > 24
  AND 7 * (8 * any_value(f.trip_count) - sum(e.trip_count)) ** 2
    > 72 * (8 * sum(e.trip_count * e.trip_count) - sum(e.trip_count) ** 2)""")

DASHBOARD_COVERAGE_SQL = _with(_PANEL + _NAIVE, """
SELECT count(*) AS zones, count(*) FILTER (listed) AS shown_zones, sum(demand) AS forecast_demand,
  COALESCE(sum(demand) FILTER (listed), 0) AS shown_demand, sum(demand) - COALESCE(sum(demand) FILTER (listed), 0) AS missing_demand,
  COALESCE(list(zone_id ORDER BY zone_id) FILTER (NOT listed AND zone_id IS NOT NULL), []) AS missing_zone_ids
FROM (SELECT zone_id, sum(predicted) AS demand, COALESCE(zone_id IN (SELECT LocationID FROM zone_lookup), false) AS listed
  FROM naive GROUP BY zone_id)""")

ZONE_DEMAND_TREND_SQL = RECURSIVE_BASELINE_FORECAST_SQL[:RECURSIVE_BASELINE_FORECAST_SQL.rindex("SELECT b.zone_id, CAST(b.step")] + """,
ahead AS (SELECT zone_id, sum(predicted) AS forecast_demand FROM blend GROUP BY zone_id),
week AS (SELECT zone_id, sum(trip_count) AS last_week_demand FROM fact, last_hour WHERE pickup_datetime > hi - INTERVAL 168 HOUR GROUP BY zone_id)
SELECT zone_id, Zone AS zone_name, last_week_demand, forecast_demand, forecast_demand - last_week_demand AS change,
  (forecast_demand - last_week_demand) / NULLIF(last_week_demand, 0) AS change_ratio,
  CASE sign(forecast_demand - last_week_demand) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS trend
FROM week JOIN ahead USING (zone_id) JOIN zone_lookup ON LocationID = zone_id"""
