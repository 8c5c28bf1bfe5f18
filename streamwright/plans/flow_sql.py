"""The flow-record jobs stated in plain SQL (DuckDB dialect), as a cross-check.

Each constant computes the same rows as the job of the same name in
:mod:`streamwright.plans.flow_jobs` over the tables registered as views
(``flow_records``, ``consumer_offsets``, ``flow_models``, ``model_weights``).
They are written for clarity on small tables, not for speed.
"""

# Distinct live records with key and value decoded (keys and values are ASCII).
_LIVE = """
live AS (
  SELECT topic, "partition", "offset", decode(key) AS series, decode(value) AS v
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM flow_records)
  WHERE value IS NOT NULL
)"""

# A field is a number when, trimmed of characters up to U+0020, it matches this.
_NUMBER_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_TRIMMED = r"regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_PARSED = f"""CASE WHEN regexp_full_match({_TRIMMED}, '{_NUMBER_RE}') THEN
      CASE WHEN {_TRIMMED} LIKE '%NaN' THEN 'NaN'::DOUBLE
           WHEN {_TRIMMED} = '-Infinity' THEN '-Infinity'::DOUBLE
           WHEN {_TRIMMED} LIKE '%Infinity' THEN 'Infinity'::DOUBLE
           ELSE TRY_CAST({_TRIMMED} AS DOUBLE) END END"""

# Non-empty fields of each live record with their position among them.
_TOKENS = _LIVE + """,
kept AS (
  SELECT *, list_filter(string_split(v, ';'), lambda x: x <> '') AS f FROM live
),
tokens AS (
  SELECT series, topic, "partition", "offset", len(f) AS n,
         unnest(range(len(f)))::INT AS pos, unnest(f) AS tok
  FROM kept
)"""

# Every value of a series with its ordinal in (topic, partition, offset, pos) order.
_VALUES = _TOKENS + f""",
kept_n AS (SELECT series, topic, "partition", "offset", len(f) AS n FROM kept),
counted AS (
  SELECT series, topic, "partition", "offset", n,
         coalesce(sum(n) OVER (PARTITION BY series ORDER BY topic, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM kept_n
),
vals AS (
  SELECT t.series, t."partition", t."offset", c.start + t.pos AS ord, {_PARSED} AS val
  FROM tokens t JOIN counted c
    ON t.series IS NOT DISTINCT FROM c.series AND t.topic = c.topic
   AND t."partition" = c."partition" AND t."offset" = c."offset"
)"""

# Groups of 14 values per series; complete ones carry the 14th value's record.
_GROUPS = _VALUES + """,
groups AS (
  SELECT series, (ord // 14)::BIGINT AS frame_no, count(*) AS size,
         count(*) - count(val) AS bad_fields,
         list(val ORDER BY ord) AS vals,
         max(CASE WHEN ord % 14 = 13 THEN "partition" END) AS "partition",
         max(CASE WHEN ord % 14 = 13 THEN "offset" END) AS "offset"
  FROM vals GROUP BY series, ord // 14
)"""

FRAMES_PER_DETECTOR_SQL = "WITH" + _GROUPS + """
SELECT series, frame_no, "partition", "offset", vals[1:12] AS flows, vals[13] AS supplied_flow,
       vals[14] AS time
FROM groups WHERE size = 14 AND bad_fields = 0
"""

REJECTED_FRAMES_SQL = "WITH" + _GROUPS + """
SELECT series, frame_no, "partition", "offset", bad_fields::INT AS bad_fields
FROM groups WHERE size = 14 AND bad_fields > 0
"""

PENDING_VALUES_SQL = "WITH" + _GROUPS + """
SELECT series, frame_no AS frames, size::INT AS pending, vals AS pending_values
FROM groups WHERE size < 14
"""

LAST_VALUE_CORRECTION_SQL = "WITH" + _GROUPS + """,
frames AS (SELECT series, frame_no, vals[12] AS y FROM groups WHERE size = 14 AND bad_fields = 0)
SELECT series, frame_no, y,
       CASE WHEN isnan(y) THEN y
            WHEN y < 82.0 THEN y - (82.0 - y) * 1.25
            WHEN y > 100.0 THEN CASE WHEN y + (y - 100.0) * 2.25 > 400.0
                                     THEN y + (y - 100.0) * 2.25 - 20.0
                                     ELSE y + (y - 100.0) * 2.25 END
            ELSE y END AS corrected,
       CASE WHEN isnan(y) THEN 'none'
            WHEN y < 82.0 THEN 'low'
            WHEN y > 100.0 THEN CASE WHEN y + (y - 100.0) * 2.25 > 400.0 THEN 'high_drop' ELSE 'high' END
            ELSE 'none' END AS branch
FROM frames
"""

CORRECTION_BRANCH_COUNTS_SQL = ("SELECT series, branch, count(*) AS frames FROM ("
                                + LAST_VALUE_CORRECTION_SQL + ") GROUP BY series, branch")

LAST_VALUE_REPORT_SQL = ("SELECT series, frame_no, corrected AS predicted, y AS actual, time FROM ("
                         + "WITH" + _GROUPS + """,
frames AS (SELECT series, frame_no, vals[12] AS y, vals[14] AS time FROM groups
           WHERE size = 14 AND bad_fields = 0)
SELECT series, frame_no, y, time,
       CASE WHEN isnan(y) THEN y
            WHEN y < 82.0 THEN y - (82.0 - y) * 1.25
            WHEN y > 100.0 THEN CASE WHEN y + (y - 100.0) * 2.25 > 400.0
                                     THEN y + (y - 100.0) * 2.25 - 20.0
                                     ELSE y + (y - 100.0) * 2.25 END
            ELSE y END AS corrected
FROM frames)""")

HOURLY_SUPPLIED_FLOW_SQL = "WITH" + _GROUPS + """,
frames AS (SELECT series, vals[13] AS s, vals[14] AS time FROM groups WHERE size = 14 AND bad_fields = 0)
SELECT series, floor(((time % 86400.0) + 86400.0) % 86400.0 / 3600.0)::INT AS hour_of_day,
       count(*) AS frames, avg(s) AS mean_flow
FROM frames WHERE isfinite(s) AND isfinite(time)
GROUP BY ALL
"""

LATE_FRAMES_SQL = "WITH" + _GROUPS + """,
frames AS (SELECT series, frame_no, vals[14] AS time FROM groups WHERE size = 14 AND bad_fields = 0),
running AS (
  SELECT *, max(CASE WHEN NOT isnan(time) THEN time END) OVER (
              PARTITION BY series ORDER BY frame_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS max_earlier_time
  FROM frames
)
SELECT series, frame_no, time, max_earlier_time, max_earlier_time - time AS lateness_seconds
FROM running WHERE NOT isnan(time) AND time < max_earlier_time
"""

DETECTOR_GAPS_SQL = "WITH" + _GROUPS + """,
times AS (
  SELECT DISTINCT series, vals[14] AS time FROM groups
  WHERE size = 14 AND bad_fields = 0 AND series IS NOT NULL AND isfinite(vals[14]) AND vals[14] >= 1e9
),
steps AS (
  SELECT *, lag(time) OVER (PARTITION BY series ORDER BY time) AS previous_time,
         CASE WHEN series = 'VDS-0000417-N' THEN 2.0::DOUBLE ELSE 30.0::DOUBLE END AS usual
  FROM times
)
SELECT series, time, previous_time, time - previous_time AS gap_seconds,
       ceil((time - previous_time) / usual)::BIGINT - 1 AS missing
FROM steps WHERE time - previous_time > usual
"""

MISALIGNED_SERIES_SQL = "WITH" + _LIVE + """,
kept AS (SELECT *, len(list_filter(string_split(v, ';'), lambda x: x <> '')) AS n FROM live),
ends AS (
  SELECT series, topic, "partition", "offset",
         sum(n) OVER (PARTITION BY series ORDER BY topic, "partition", "offset") AS e,
         sum(n) OVER (PARTITION BY series) AS total
  FROM kept
),
last_aligned AS (
  SELECT series, max(CASE WHEN e % 14 = 0 THEN (topic, "partition", "offset") END) AS la
  FROM ends GROUP BY series
),
firsts AS (
  SELECT e.series, min((e.topic, e."partition", e."offset")) AS first, any_value(total) AS total
  FROM ends e JOIN last_aligned l ON e.series IS NOT DISTINCT FROM l.series
  WHERE e.total % 14 <> 0 AND (l.la IS NULL OR (e.topic, e."partition", e."offset") > l.la)
  GROUP BY e.series
)
SELECT series, first[2] AS first_partition, first[3] AS first_offset, (total % 14)::INT AS shift
FROM firsts
"""

WHOLE_FRAME_RECORDS_SQL = "WITH" + _LIVE + f""",
kept AS (SELECT *, list_filter(string_split(v, ';'), lambda x: x <> '') AS f FROM live),
parsed AS (
  SELECT "partition", "offset", len(f) AS n, list_transform(f, lambda tok: {_PARSED}) AS vals FROM kept
)
SELECT "partition", "offset", vals[1:12] AS flows, vals[13] AS supplied_flow, vals[14] AS time
FROM parsed WHERE n = 14 AND list_count(vals) = 14
"""

FRAMES_WITHIN_RECORDS_SQL = "WITH" + _LIVE + f""",
kept AS (SELECT *, list_filter(string_split(v, ';'), lambda x: x <> '') AS f FROM live),
parsed AS (
  SELECT "partition", "offset", series, list_transform(f, lambda tok: {_PARSED}) AS vals FROM kept
),
cut AS (
  SELECT "partition", "offset", series, vals,
         unnest(range((len(vals) // 14)::BIGINT))::INT AS frame_in_record
  FROM parsed
),
framed AS (
  SELECT *, vals[frame_in_record * 14 + 1 : frame_in_record * 14 + 14] AS fr FROM cut
)
SELECT "partition", "offset", frame_in_record, series, fr[1:12] AS flows, fr[13] AS supplied_flow,
       fr[14] AS time
FROM framed WHERE list_count(fr) = 14
"""

TOPIC_RECORDS_SQL = "WITH" + _LIVE + """,
ts AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
       FROM flow_records)
SELECT l."partition", l."offset", l.series AS key, l.v AS value, ts."timestamp"
FROM live l JOIN ts USING (topic, "partition", "offset")
"""

REPEATED_IDENTITIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM flow_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
           FROM flow_records)
SELECT a."partition", a."offset", decode(a.key) AS key
FROM r a JOIN r b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset" + 1
WHERE a.value IS NOT NULL AND a.key IS NOT DISTINCT FROM b.key AND a.value = b.value
"""

_LATEST_COMMITS = """
latest AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1
)"""

RECORDS_FROM_GROUP_POSITION_SQL = "WITH" + _LIVE + "," + _LATEST_COMMITS + """
SELECT l."partition", l."offset", l.series AS key, l.v AS value
FROM live l LEFT JOIN (SELECT * FROM latest WHERE group_id = 'flow-forecast') c
  ON c.topic = l.topic AND c."partition" = l."partition"
WHERE c.committed_offset IS NULL OR l."offset" >= c.committed_offset
"""

CONSUMER_LAG_SQL = "WITH" + _LATEST_COMMITS + """,
bounds AS (SELECT topic, "partition", min("offset") AS s, max("offset") + 1 AS e
           FROM flow_records GROUP BY topic, "partition"),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets)
SELECT g.group_id, b."partition", b.e AS end_offset, c.committed_offset,
       b.e - coalesce(c.committed_offset, b.s) AS lag
FROM bounds b CROSS JOIN groups g
LEFT JOIN latest c ON c.group_id = g.group_id AND c.topic = b.topic AND c."partition" = b."partition"
"""

FIELDS_SQL = "WITH" + _LIVE + """,
s AS (SELECT "partition", "offset",
             CASE WHEN v = '' THEN [''] WHEN rtrim(v, ';') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(v, ';'), ';') END AS f
      FROM live)
SELECT "partition", "offset", unnest(range(len(f)))::INT AS pos, unnest(f) AS token FROM s
"""

NON_EMPTY_FIELDS_SQL = "WITH" + _TOKENS + """
SELECT "partition", "offset", pos, tok AS token FROM tokens
"""

LENIENT_NUMBERS_SQL = "WITH" + _TOKENS + f"""
SELECT "partition", "offset", pos, {_PARSED} AS value FROM tokens
"""

NON_NUMBER_FIELDS_SQL = "WITH" + _TOKENS + f"""
SELECT t."partition", t."offset", t.series AS key, t.pos, t.tok AS token
FROM tokens t WHERE NOT regexp_full_match({_TRIMMED}, '{_NUMBER_RE}')
"""

SCALED_FLOWS_SQL = "WITH" + _GROUPS + """,
scale AS (SELECT input_scale AS k FROM flow_models WHERE model_id = 'flow-lstm-2026a')
SELECT series, frame_no, list_transform(vals[1:12], lambda x: x * k) AS scaled
FROM groups, scale WHERE size = 14 AND bad_fields = 0
"""

UPSERTED_FORECASTS_SQL = ("SELECT series, time,"
                          " arg_max(predicted, (\"partition\", \"offset\", frame_no)) AS predicted,"
                          " arg_max(actual, (\"partition\", \"offset\", frame_no)) AS actual,"
                          " max((\"partition\", \"offset\"))[1] AS \"partition\","
                          " max((\"partition\", \"offset\"))[2] AS \"offset\" FROM ("
                          + "WITH" + _GROUPS + """,
frames AS (SELECT series, frame_no, "partition", "offset", vals[12] AS y, vals[14] AS time FROM groups
           WHERE size = 14 AND bad_fields = 0)
SELECT series, time, "partition", "offset", frame_no, y AS actual,
       CASE WHEN isnan(y) THEN y
            WHEN y < 82.0 THEN y - (82.0 - y) * 1.25
            WHEN y > 100.0 THEN CASE WHEN y + (y - 100.0) * 2.25 > 400.0
                                     THEN y + (y - 100.0) * 2.25 - 20.0
                                     ELSE y + (y - 100.0) * 2.25 END
            ELSE y END AS predicted
FROM frames) GROUP BY series, time""")

MODEL_SHAPE_CHECK_SQL = """
WITH cells AS (
  SELECT model_id, layer, tensor, row_idx, col_idx, count(*) AS copies,
         bool_and(isfinite(weight)) AS finite
  FROM model_weights GROUP BY ALL
),
j AS (
  SELECT coalesce(c.model_id, m.model_id) AS model_id, m.units::BIGINT AS u, m.model_id IS NOT NULL AS described,
         c.layer, c.tensor, c.row_idx, c.col_idx, c.copies, c.finite
  FROM cells c FULL OUTER JOIN flow_models m ON c.model_id = m.model_id
),
r AS (
  SELECT *, coalesce(
    (layer = 'lstm' AND tensor IN ('kernel', 'bias') AND row_idx = 0 AND col_idx BETWEEN 0 AND 4 * u - 1)
    OR (layer = 'lstm' AND tensor = 'recurrent_kernel' AND row_idx BETWEEN 0 AND u - 1
        AND col_idx BETWEEN 0 AND 4 * u - 1)
    OR (layer = 'dense' AND tensor = 'kernel' AND row_idx BETWEEN 0 AND u - 1 AND col_idx = 0)
    OR (layer = 'dense' AND tensor = 'bias' AND row_idx = 0 AND col_idx = 0), false) AS req
  FROM j
)
SELECT model_id,
       CASE WHEN bool_or(described) THEN any_value(9 * u + 4 * u * u + 1) END::BIGINT AS expected,
       count(*) FILTER (WHERE req)::BIGINT AS present,
       coalesce(sum(CASE WHEN layer IS NULL THEN 0 WHEN req THEN copies - 1 ELSE copies END), 0)::BIGINT AS extra,
       coalesce(bool_or(described), false)
         AND count(*) FILTER (WHERE req) = any_value(9 * u + 4 * u * u + 1)
         AND coalesce(sum(CASE WHEN layer IS NULL THEN 0 WHEN req THEN copies - 1 ELSE copies END), 0) = 0
         AND coalesce(bool_and(finite), true) AS usable
FROM r GROUP BY model_id
"""

# Framing keyed by Kafka partition: the series is (topic, partition).
FRAMES_PER_PARTITION_SQL = ("WITH" + _GROUPS.replace(
    'decode(key) AS series', "topic || '/' || \"partition\" AS series") + """
SELECT "partition", frame_no, "offset", vals[1:12] AS flows, vals[13] AS supplied_flow, vals[14] AS time
FROM groups WHERE size = 14 AND bad_fields = 0
""")

# The stream job's frames carry no record identity.
STREAM_FRAMES_SQL = FRAMES_PER_DETECTOR_SQL.replace(
    'SELECT series, frame_no, "partition", "offset", vals[1:12]', 'SELECT series, frame_no, vals[1:12]')

# Per-detector health report.
DETECTOR_SUMMARY_SQL = "WITH" + _GROUPS + """,
per_records AS (SELECT series, count(*) AS records, sum(n)::BIGINT AS "values" FROM kept_n GROUP BY series),
per_frames AS (
  SELECT series,
         count(*) FILTER (WHERE size = 14 AND bad_fields = 0) AS frames,
         count(*) FILTER (WHERE size = 14 AND bad_fields > 0) AS rejected_frames,
         coalesce(max(CASE WHEN size < 14 THEN size END), 0)::INT AS pending,
         min(CASE WHEN size = 14 AND bad_fields = 0 AND NOT isnan(vals[14]) THEN vals[14] END) AS first_time,
         max(CASE WHEN size = 14 AND bad_fields = 0 AND NOT isnan(vals[14]) THEN vals[14] END) AS last_time
  FROM groups GROUP BY series
)
SELECT r.series, r.records, r."values", f.frames, f.rejected_frames, f.pending, f.first_time, f.last_time
FROM per_records r JOIN per_frames f ON r.series IS NOT DISTINCT FROM f.series
"""

# Last-value report over the records at or after the backfill group's positions.
BACKFILL_REPORT_SQL = LAST_VALUE_REPORT_SQL.replace(
    'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM flow_records)',
    """FROM (SELECT DISTINCT ON (topic, "partition", "offset") r.* FROM flow_records r
          LEFT JOIN (SELECT topic, "partition", committed_offset FROM (
                       SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                                    ORDER BY committed_at DESC, committed_offset DESC) AS rn
                       FROM consumer_offsets WHERE group_id = 'flow-forecast-backfill') WHERE rn = 1) c
            ON c.topic = r.topic AND c."partition" = r."partition"
          WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset)""")
