"""The delivery-log jobs stated in plain SQL (DuckDB dialect), as a cross-check.

Each constant computes the same rows as the job of the same name in
:mod:`streamwright.plans.word_jobs` over the ``nsq_messages`` table.  Jobs
whose result depends on decoding invalid UTF-8 with replacement characters
have no SQL form here: DuckDB has no lenient decoder.  Word counting in
:data:`BATCH_VOLUME_SQL` splits the raw bytes on U+0020, which gives the same
number of words because a replacement never swallows a space.
"""

FIRST_DELIVERY_PER_MESSAGE_SQL = """
SELECT msg_id, arg_min(body, attempts) AS body, arg_min(published_at, attempts) AS published_at,
       arg_min(received_at, attempts) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT attempts) AS deliveries
FROM nsq_messages GROUP BY msg_id
"""

EARLIEST_DELIVERY_PER_MESSAGE_SQL = """
SELECT msg_id, attempts, received_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, attempts) AS rn
  FROM nsq_messages) WHERE rn = 1
"""

REDELIVERIES_PER_BROKER_SQL = """
WITH per AS (
  SELECT nsqd_address, msg_id, count(*) AS n_rows, count(DISTINCT attempts) AS n_attempts,
         max(attempts) AS max_attempts
  FROM nsq_messages GROUP BY nsqd_address, msg_id
)
SELECT nsqd_address, count(*) AS messages, count(*) FILTER (WHERE n_attempts > 1) AS redelivered,
       max(max_attempts)::INT AS max_attempts, (sum(n_rows) - sum(n_attempts))::BIGINT AS repeated_rows
FROM per GROUP BY nsqd_address
"""

BATCH_VOLUME_SQL = """
WITH d AS (
  SELECT date_trunc('second', received_at) AS batch_start, msg_id, octet_length(body) AS bytes,
         body::VARCHAR AS t
  FROM nsq_messages
)
SELECT batch_start, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
       sum(bytes)::BIGINT AS body_bytes,
       sum(CASE WHEN t = '' THEN 1 WHEN rtrim(t, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(t, ' '), ' ')) END)::BIGINT AS words
FROM d GROUP BY batch_start
"""

INVALID_UTF8_DELIVERIES_SQL = """
SELECT msg_id, attempts, received_at, body FROM nsq_messages WHERE try(decode(body)) IS NULL
"""
