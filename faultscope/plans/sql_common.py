"""SQL fragments shared by the DuckDB reference queries that test the jobs.

Each job module keeps its reference SQL as a top-level constant beside the
job; these common table expressions state the shared definitions once.  They
are independent of the Spark code: time validity comes from ``strptime``,
as-of matches from ``ASOF JOIN``.
"""

# Usable history rows: files named '<cause>.<...>.event.<ext>', exact time
# layouts with valid calendar values, decimal downtimes after trimming spaces.
HISTORY_READ_CTE = r"""
history_typed AS (
  SELECT asset_id, file_name, row_no, split_part(file_name, '.', 1) AS cause,
         date_text, downtime_text,
         CASE WHEN regexp_full_match(date_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{2})')
              THEN try_strptime(substr(date_text, 1, 13) || ':' || substr(date_text, 15, 2) || ':'
                                || substr(date_text, 18, 2), '%Y-%m-%d %H:%M:%S') END AS event_ts,
         CASE WHEN regexp_full_match(trim(downtime_text), '[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(downtime_text) AS DOUBLE) END AS downtime
  FROM history_rows
  WHERE len(string_split(file_name, '.')) >= 3
    AND string_split(file_name, '.')[-2] = 'event'
),
history_read AS (
  SELECT asset_id, file_name, row_no, cause, date_text, event_ts, downtime
  FROM history_typed WHERE event_ts IS NOT NULL AND downtime IS NOT NULL
),
history_pos AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, cause ORDER BY event_ts, file_name, row_no) AS position,
         count(*) OVER (PARTITION BY asset_id, cause) AS series_rows
  FROM history_read
),
history_win AS (
  SELECT * FROM (
    SELECT *, CASE WHEN count(downtime) OVER w = 5 THEN avg(downtime) OVER w END AS trailing_mean
    FROM history_pos
    WINDOW w AS (PARTITION BY asset_id, cause ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
  ) WHERE trailing_mean IS NOT NULL
),
history_models AS (
  SELECT asset_id, cause, count(*) AS n, avg(trailing_mean) AS mean_x, avg(downtime) AS mean_y,
         CASE WHEN var_pop(trailing_mean) <= 1e-24 * greatest(avg(trailing_mean) * avg(trailing_mean), 1)
              THEN 0.0 ELSE covar_pop(trailing_mean, downtime) / var_pop(trailing_mean) END AS slope
  FROM history_win GROUP BY asset_id, cause
),
history_estimates AS (
  SELECT w.asset_id, w.cause, w.event_ts, w.date_text,
         m.mean_y + m.slope * (w.trailing_mean - m.mean_x) AS estimate
  FROM history_win w JOIN history_models m USING (asset_id, cause)
  WHERE w.position = w.series_rows
)
"""

# Line positions of log files and resume sources, classified by their
# first-fetched line.
LOG_POSITIONS_CTE = r"""
positions AS (
  SELECT asset_id, file_name, line_no, min(fetched_at) AS first_fetched_at,
         arg_min(line, fetched_at) AS line
  FROM log_lines
  WHERE file_name LIKE '%.log' OR contains(file_name, 'treatment')
  GROUP BY asset_id, file_name, line_no
),
parsed AS (
  SELECT *,
         file_name LIKE '%.log' AND contains(lower(line), 'error') AS is_error,
         contains(file_name, 'treatment') AND contains(lower(line), 'resume') AS is_resume,
         CASE WHEN regexp_matches(line, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}( |$)')
              THEN try_strptime(
                 CAST(2000 + CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 3) AS INT) AS VARCHAR)
                 || '-' || lpad(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 1), 2, '0')
                 || '-' || lpad(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 2), 2, '0')
                 || ' ' || lpad(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 4), 2, '0')
                 || ':' || lpad(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 5), 2, '0')
                 || ':' || lpad(regexp_extract(line, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 6), 2, '0'),
                 '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(line, '\(([A-Za-z0-9_]+)\)', 1), '') AS cause
  FROM positions
),
fault_events AS (
  SELECT asset_id, file_name, line_no, cause, ts AS event_ts
  FROM parsed WHERE is_error AND ts IS NOT NULL AND cause IS NOT NULL
),
resume_events AS (
  SELECT asset_id, file_name, line_no, ts AS resume_ts
  FROM parsed WHERE is_resume AND ts IS NOT NULL
),
incident_downtime AS (
  SELECT f.asset_id, f.file_name, f.line_no, f.cause, f.event_ts, r.resume_ts,
         date_diff('microsecond', f.event_ts, r.resume_ts) / 6e7 AS downtime
  FROM fault_events f ASOF LEFT JOIN resume_events r
    ON f.asset_id = r.asset_id AND r.resume_ts > f.event_ts
),
closed_incidents AS (
  SELECT * FROM incident_downtime WHERE resume_ts IS NOT NULL
)
"""
