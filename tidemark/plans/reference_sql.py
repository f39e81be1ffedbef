"""Reference SQL (DuckDB dialect) stating what each read-only job returns.

Each constant is one self-contained query over views named after the source tables
(``order_change_log``, ``loaded_files``, ``metadata_audit``). The SQL follows the plain
definitions -- row_number windows, correlated EXISTS, spans of validity for the snapshots --
so it checks the Spark plans, which compute the same results another way.
"""

LANDED = """
landed AS (
  SELECT * FROM order_change_log
  WHERE source_file IN (SELECT source_file FROM loaded_files)
)"""

EVENTS = LANDED + """,
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_seq ORDER BY source_file, row_num) AS rn
    FROM landed WHERE tx_seq IS NOT NULL)
  WHERE rn = 1
)"""

CURRENT = EVENTS + """,
flags AS (
  SELECT order_id,
         bool_or(coalesce(op = 'D', false)) AS is_deleted,
         min(CASE WHEN op = 'D' THEN changed_at END) AS deleted_at
  FROM events GROUP BY order_id
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY tx_seq DESC) AS rn FROM events)
  WHERE rn = 1
),
current AS (
  SELECT l.order_id, l.customer_id, l.status, l.amount, l.changed_at,
         l.tx_seq AS latest_tx_seq, f.is_deleted, f.deleted_at
  FROM latest l JOIN flags f ON l.order_id IS NOT DISTINCT FROM f.order_id
)"""

FLAGGED = LANDED + """,
flagged AS (
  SELECT l.*,
         coalesce(EXISTS (SELECT 1 FROM landed p
                          WHERE p.tx_seq = l.tx_seq AND p.source_file < l.source_file), false)
           AS is_redelivered
  FROM landed l
)"""

RUN_TIME = "(SELECT max(loaded_at) FROM loaded_files)"


def _key(col: str) -> str:
    return f"CAST(md5_number_upper(coalesce(CAST({col} AS VARCHAR), '')) AS DECIMAL(20,0))"


STAGE_CHANGES_SQL = "WITH " + LANDED + """
SELECT source_file || ':' || CAST(row_num AS VARCHAR) AS record_key, * FROM landed"""

ORDER_SURROGATE_KEYS_SQL = "WITH " + LANDED + f"""
SELECT order_id, {_key('order_id')} AS order_key FROM (SELECT DISTINCT order_id FROM landed)"""

DEDUPE_CHANGES_SQL = "WITH " + EVENTS + """
SELECT source_file || ':' || CAST(row_num AS VARCHAR) AS record_key, * FROM events"""

LATEST_PER_ORDER_SQL = "WITH " + CURRENT + """
SELECT source_file || ':' || CAST(row_num AS VARCHAR) AS record_key, * FROM latest"""

STICKY_DELETE_FLAGS_SQL = "WITH " + CURRENT + """
SELECT e.source_file || ':' || CAST(e.row_num AS VARCHAR) AS record_key, e.*, f.is_deleted, f.deleted_at
FROM events e JOIN flags f ON e.order_id IS NOT DISTINCT FROM f.order_id"""

APPLY_CDC_SQL = "WITH " + CURRENT + """
SELECT l.source_file || ':' || CAST(l.row_num AS VARCHAR) AS record_key, l.*, f.is_deleted, f.deleted_at
FROM latest l JOIN flags f ON l.order_id IS NOT DISTINCT FROM f.order_id"""

ORDER_CURRENT_SQL = "WITH " + CURRENT + """
SELECT * FROM current"""

DIM_ORDER_SQL = "WITH " + CURRENT + f"""
SELECT {_key('order_id')} AS order_key, {_key('customer_id')} AS customer_key, *,
       {RUN_TIME} AS run_timestamp
FROM current"""

DIM_CUSTOMER_SQL = "WITH " + EVENTS + f"""
SELECT {_key('customer_id')} AS customer_key, customer_id, {RUN_TIME} AS run_timestamp
FROM (SELECT DISTINCT customer_id FROM events)"""

FACT_ORDER_CHANGE_SQL = "WITH " + EVENTS + f"""
SELECT tx_seq, order_id, customer_id, op, status, amount, changed_at, source_file,
       {RUN_TIME} AS run_timestamp
FROM events"""

OPEN_ORDERS_SQL = "WITH " + CURRENT + """
SELECT order_id, customer_id, status, amount, changed_at FROM current WHERE NOT is_deleted"""

CHECK_NO_DELETED_OPEN_SQL = "WITH " + CURRENT + """
SELECT o.order_id, o.status
FROM (SELECT * FROM current WHERE NOT is_deleted) o
JOIN current d ON o.order_id = d.order_id WHERE d.is_deleted"""

CHECK_NO_RESURRECTION_SQL = "WITH " + CURRENT + """
SELECT f.tx_seq, f.order_id FROM events f JOIN current d ON f.order_id = d.order_id
WHERE f.op = 'D' AND NOT d.is_deleted"""

CHECK_COUNTS_PER_BATCH_SQL = "WITH " + LANDED + """
SELECT source_file AS batch, count(*) AS rows,
       count(*) FILTER (WHERE op IS NULL) AS null_op,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE tx_seq IS NULL) AS null_tx_seq,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE op IS NOT NULL AND op NOT IN ('I', 'U', 'D')) AS bad_op,
       count(*) FILTER (WHERE status IS NOT NULL
                        AND status NOT IN ('pending', 'paid', 'shipped', 'cancelled')) AS bad_status
FROM landed GROUP BY source_file"""

CHECK_ACCEPTED_VALUES_SQL = "WITH " + CURRENT + """
SELECT 'stage' AS relation, 'op' AS column_name, op AS value, count(*) AS occurrences
FROM landed WHERE op NOT IN ('I', 'U', 'D') GROUP BY op
UNION ALL SELECT 'deduped', 'op', op, count(*) FROM events WHERE op NOT IN ('I', 'U', 'D') GROUP BY op
UNION ALL SELECT 'deduped', 'status', status, count(*) FROM events
  WHERE status NOT IN ('pending', 'paid', 'shipped', 'cancelled') GROUP BY status
UNION ALL SELECT 'dim_order', 'status', status, count(*) FROM current
  WHERE status NOT IN ('pending', 'paid', 'shipped', 'cancelled') GROUP BY status
UNION ALL SELECT 'fact', 'op', op, count(*) FROM events WHERE op NOT IN ('I', 'U', 'D') GROUP BY op
UNION ALL SELECT 'fact', 'status', status, count(*) FROM events
  WHERE status NOT IN ('pending', 'paid', 'shipped', 'cancelled') GROUP BY status"""

CHECK_RELATIONSHIPS_SQL = "WITH " + CURRENT + """
SELECT 'dim_order' AS relation, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value,
       count(*) AS child_rows
FROM current c WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.customer_id = c.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'fact', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM events f WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current d WHERE d.order_id = f.order_id)
GROUP BY order_id"""

CONFLICTING_REDELIVERIES_SQL = "WITH " + LANDED + """
, per_seq AS (
  SELECT tx_seq, count(*) AS deliveries,
         count(DISTINCT (op, order_id, customer_id, status, amount, changed_at)) AS versions,
         min((source_file, row_num)) AS kept,
         count(DISTINCT op) + max(CASE WHEN op IS NULL THEN 1 ELSE 0 END) AS n_op,
         count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS n_order_id,
         count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_customer_id,
         count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS n_status,
         count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS n_amount,
         count(DISTINCT changed_at) + max(CASE WHEN changed_at IS NULL THEN 1 ELSE 0 END) AS n_changed_at
  FROM landed WHERE tx_seq IS NOT NULL GROUP BY tx_seq
)
SELECT tx_seq, deliveries, versions, kept[1] AS kept_file, kept[2] AS kept_row_num,
       concat_ws(',', CASE WHEN n_op > 1 THEN 'op' END, CASE WHEN n_order_id > 1 THEN 'order_id' END,
                 CASE WHEN n_customer_id > 1 THEN 'customer_id' END, CASE WHEN n_status > 1 THEN 'status' END,
                 CASE WHEN n_amount > 1 THEN 'amount' END, CASE WHEN n_changed_at > 1 THEN 'changed_at' END)
         AS differing_columns
FROM per_seq WHERE versions > 1"""

SAME_FILE_DUPLICATES_SQL = "WITH " + LANDED + """
SELECT source_file, tx_seq, count(*) AS copies,
       count(DISTINCT (op, order_id, customer_id, status, amount, changed_at)) = 1 AS identical
FROM landed WHERE tx_seq IS NOT NULL GROUP BY source_file, tx_seq HAVING count(*) > 1"""

BATCH_CUTOFFS_SQL = "WITH " + EVENTS + """
SELECT source_file AS batch, max(tx_seq) AS cutoff_tx_seq FROM events GROUP BY source_file"""

LATE_ARRIVALS_SQL = "WITH " + EVENTS + """
, cut AS (SELECT source_file, max(tx_seq) AS c FROM events GROUP BY source_file)
SELECT * FROM (
  SELECT e.tx_seq, e.order_id, e.source_file,
         (SELECT max(c) FROM cut WHERE cut.source_file < e.source_file) AS prior_cutoff
  FROM events e)
WHERE tx_seq < prior_cutoff"""

# An event is its order's state from its own sequence number up to the order's next one, so a
# snapshot holds the spans that its cut-off lies in.
SNAPSHOTS = EVENTS + """,
spans AS (
  SELECT order_id, status, amount, tx_seq AS since,
         lead(tx_seq) OVER history AS until,
         count(*) FILTER (WHERE op = 'D') OVER history > 0 AS is_deleted
  FROM events WHERE order_id IS NOT NULL
  WINDOW history AS (PARTITION BY order_id ORDER BY tx_seq)
),
cutoffs AS (SELECT source_file AS batch, max(tx_seq) AS cutoff FROM events GROUP BY source_file),
snapshots AS (
  SELECT batch, order_id, status, amount, is_deleted
  FROM cutoffs JOIN spans ON cutoff >= since AND (until IS NULL OR cutoff < until)
)"""

STATE_AS_OF_BATCHES_SQL = "WITH " + SNAPSHOTS + """
SELECT * FROM snapshots"""

AS_OF_COUNTS_PER_BATCH_SQL = "WITH " + SNAPSHOTS + """
SELECT batch, count(order_id) AS orders, count_if(is_deleted) AS deleted_orders, count_if(NOT is_deleted) AS open_orders
FROM cutoffs LEFT JOIN snapshots USING (batch) GROUP BY batch"""

SNAPSHOT_CHANGES_BETWEEN_BATCHES_SQL = "WITH " + SNAPSHOTS + """,
steps AS (SELECT batch, lag(batch) OVER (ORDER BY batch) AS previous FROM cutoffs),
before AS (
  SELECT steps.batch, order_id, status, amount, is_deleted
  FROM steps JOIN snapshots ON snapshots.batch = steps.previous
)
SELECT batch, order_id,
       CASE WHEN b.is_deleted IS NULL THEN 'new' WHEN s.is_deleted IS NULL THEN 'gone' ELSE 'changed' END AS change,
       s.status, s.amount, s.is_deleted
FROM snapshots s FULL JOIN before b USING (batch, order_id)
WHERE (s.status, s.amount, s.is_deleted) IS DISTINCT FROM (b.status, b.amount, b.is_deleted)"""

REDELIVERED_CHANGES_SQL = "WITH " + FLAGGED + """
SELECT source_file, row_num, tx_seq, order_id, op FROM flagged WHERE is_redelivered"""

FIRST_DELIVERIES_SQL = "WITH " + FLAGGED + """
SELECT source_file, row_num, tx_seq, order_id, op FROM flagged WHERE NOT is_redelivered"""

TOUCHED_BY_LAST_BATCH_SQL = "WITH " + CURRENT + """
, last_file AS (SELECT source_file FROM loaded_files ORDER BY loaded_at DESC, source_file DESC LIMIT 1)
SELECT c.order_id, c.latest_tx_seq, c.is_deleted,
       EXISTS (SELECT 1 FROM events e WHERE e.tx_seq = c.latest_tx_seq
               AND e.source_file = (SELECT source_file FROM last_file)) AS touched
FROM current c"""

CHANGE_TIMELINE_SQL = "WITH " + CURRENT + """
, first_del AS (SELECT order_id, min(tx_seq) AS d FROM events WHERE op = 'D' GROUP BY order_id)
SELECT e.order_id, e.tx_seq,
       row_number() OVER (PARTITION BY e.order_id ORDER BY e.tx_seq) AS seq_in_order,
       e.op, e.status, e.amount, e.changed_at, e.source_file,
       coalesce(e.op IS DISTINCT FROM 'D' AND e.tx_seq > fd.d, false) AS after_delete,
       c.status AS current_status, c.is_deleted AS current_is_deleted
FROM events e
LEFT JOIN first_del fd ON fd.order_id = e.order_id
LEFT JOIN current c ON c.order_id = e.order_id
WHERE e.order_id IS NOT NULL"""

EVENTS_AFTER_DELETE_SQL = "WITH " + EVENTS + """
, first_del AS (SELECT order_id, min(tx_seq) AS d FROM events WHERE op = 'D' GROUP BY order_id)
SELECT e.order_id, e.tx_seq, e.op, e.status, e.amount, fd.d AS first_delete_tx_seq
FROM events e JOIN first_del fd ON fd.order_id = e.order_id
WHERE e.op IS DISTINCT FROM 'D' AND e.tx_seq > fd.d"""

NOOP_UPDATES_SQL = "WITH " + EVENTS + """
, prev AS (
  SELECT order_id, tx_seq, op, customer_id, status, amount,
         lag(tx_seq) OVER w AS p_seq, lag(customer_id) OVER w AS p_customer,
         lag(status) OVER w AS p_status, lag(amount) OVER w AS p_amount
  FROM events WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY tx_seq)
)
SELECT order_id, tx_seq, p_seq AS previous_tx_seq FROM prev
WHERE op = 'U' AND p_seq IS NOT NULL AND customer_id IS NOT DISTINCT FROM p_customer
  AND status IS NOT DISTINCT FROM p_status AND amount IS NOT DISTINCT FROM p_amount"""

ORDERS_WITH_CUSTOMER_CHANGES_SQL = "WITH " + EVENTS + """
SELECT order_id, count(DISTINCT customer_id) AS customers,
       arg_min(customer_id, tx_seq) FILTER (WHERE customer_id IS NOT NULL) AS first_customer_id,
       (SELECT e2.customer_id FROM events e2 WHERE e2.order_id = e.order_id
        ORDER BY e2.tx_seq DESC LIMIT 1) AS current_customer_id
FROM events e WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT customer_id) > 1"""

MANIFEST_GAPS_SQL = """
WITH landed_files AS (SELECT source_file, count(*) AS n FROM order_change_log GROUP BY source_file)
SELECT source_file, 'listed_without_rows' AS gap, 0 AS landed_rows FROM loaded_files
WHERE source_file NOT IN (SELECT source_file FROM landed_files)
UNION ALL
SELECT source_file, 'landed_not_listed', n FROM landed_files
WHERE source_file NOT IN (SELECT source_file FROM loaded_files)"""

BATCH_OP_COUNTS_SQL = "WITH " + FLAGGED + """
SELECT source_file AS batch,
       count(*) FILTER (WHERE NOT is_redelivered AND op = 'I') AS inserts,
       count(*) FILTER (WHERE NOT is_redelivered AND op = 'U') AS updates,
       count(*) FILTER (WHERE NOT is_redelivered AND op = 'D') AS deletes,
       count(*) FILTER (WHERE NOT is_redelivered AND (op IS NULL OR op NOT IN ('I', 'U', 'D'))) AS other_ops,
       count(*) FILTER (WHERE is_redelivered) AS redelivered,
       count(*) AS total
FROM flagged GROUP BY source_file"""

CDC_SUMMARY_SQL = "WITH " + CURRENT + """
, redel AS (SELECT count(*) AS n FROM landed l WHERE EXISTS (
    SELECT 1 FROM landed p WHERE p.tx_seq = l.tx_seq AND p.source_file < l.source_file))
SELECT (SELECT count(*) FROM current) AS orders_total,
       (SELECT count(*) FILTER (WHERE NOT is_deleted) FROM current) AS orders_open,
       (SELECT count(*) FILTER (WHERE is_deleted) FROM current) AS orders_deleted,
       (SELECT count(*) FROM events) AS changes_applied,
       (SELECT n FROM redel) AS redelivered_ignored"""

BATCH_DELTAS_SQL = "WITH " + FLAGGED.replace("WITH ", "") + """
, events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_seq ORDER BY source_file, row_num) AS rn
    FROM landed WHERE tx_seq IS NOT NULL)
  WHERE rn = 1)
, per_order AS (SELECT order_id, min(source_file) AS first_file,
                       min(source_file) FILTER (WHERE op = 'D') AS del_file
                FROM events GROUP BY order_id)
SELECT f.source_file AS batch,
       (SELECT count(*) FROM per_order WHERE first_file = f.source_file) AS new_orders,
       (SELECT count(*) FROM per_order WHERE del_file = f.source_file) AS newly_deleted_orders,
       count(*) FILTER (WHERE f.is_redelivered) AS redelivered
FROM flagged f GROUP BY f.source_file"""

BATCH_HISTORY_SQL = "WITH " + FLAGGED.replace("WITH ", "") + """
, events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_seq ORDER BY source_file, row_num) AS rn
    FROM landed WHERE tx_seq IS NOT NULL)
  WHERE rn = 1)
, files AS (SELECT DISTINCT source_file FROM landed)
SELECT f.source_file AS batch,
       (SELECT count(*) FROM flagged x WHERE x.source_file = f.source_file AND NOT x.is_redelivered AND x.op = 'I') AS inserts,
       (SELECT count(*) FROM flagged x WHERE x.source_file = f.source_file AND NOT x.is_redelivered AND x.op = 'U') AS updates,
       (SELECT count(*) FROM flagged x WHERE x.source_file = f.source_file AND NOT x.is_redelivered AND x.op = 'D') AS deletes,
       (SELECT count(*) FROM flagged x WHERE x.source_file = f.source_file AND x.is_redelivered) AS redelivered,
       (SELECT count(*) FROM flagged x WHERE x.source_file = f.source_file) AS total,
       (SELECT count(*) FROM (SELECT order_id FROM events e WHERE e.source_file <= f.source_file
                              GROUP BY order_id HAVING NOT bool_or(coalesce(op = 'D', false)))) AS open_orders,
       (SELECT count(*) FROM events e WHERE e.source_file <= f.source_file) AS fact_rows
FROM files f"""

SAMPLE_FACT_ROWS_SQL = "WITH " + EVENTS + """
SELECT tx_seq, order_id, customer_id, op, status, amount, changed_at, source_file FROM events
ORDER BY tx_seq ASC NULLS LAST, order_id ASC NULLS LAST, customer_id ASC NULLS LAST, op ASC NULLS LAST,
         status ASC NULLS LAST, amount ASC NULLS LAST, changed_at ASC NULLS LAST, source_file ASC NULLS LAST
LIMIT 120"""

RECENT_AUDIT_SQL = """
SELECT model_name, row_count, invocation_id, loaded_at FROM metadata_audit
ORDER BY loaded_at DESC, model_name, invocation_id, row_count LIMIT 200"""

STATE_AS_OF_SEQUENCE_SQL = "WITH " + EVENTS + """
, cuts AS (SELECT source_file, max(tx_seq) AS c, row_number() OVER (ORDER BY source_file) AS pos,
                  count(*) OVER () AS n FROM events GROUP BY source_file)
, picked AS (SELECT c FROM cuts WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
, ev AS (SELECT * FROM events WHERE tx_seq <= (SELECT c FROM picked))
, flags AS (SELECT order_id, bool_or(coalesce(op = 'D', false)) AS is_deleted,
                   min(CASE WHEN op = 'D' THEN changed_at END) AS deleted_at FROM ev GROUP BY order_id)
, latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY tx_seq DESC) AS rn FROM ev) WHERE rn = 1)
SELECT l.order_id, l.customer_id, l.status, l.amount, l.changed_at, l.tx_seq AS latest_tx_seq,
       f.is_deleted, f.deleted_at
FROM latest l JOIN flags f ON l.order_id IS NOT DISTINCT FROM f.order_id"""

CHECK_UNIQUE_KEYS_SQL = "WITH " + CURRENT + """
, stage AS (SELECT source_file || ':' || CAST(row_num AS VARCHAR) AS record_key FROM landed)
SELECT 'stage' AS relation, 'record_key' AS column_name, record_key AS value, count(*) AS occurrences
FROM stage WHERE record_key IS NOT NULL GROUP BY record_key HAVING count(*) > 1
UNION ALL SELECT 'deduped', 'tx_seq', CAST(tx_seq AS VARCHAR), count(*) FROM events
  WHERE tx_seq IS NOT NULL GROUP BY tx_seq HAVING count(*) > 1
UNION ALL SELECT 'current', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM current
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

APPROX_DISTINCT_ORDERS_PER_BATCH_SQL = "WITH " + LANDED + """
SELECT source_file AS batch, CAST(count(DISTINCT order_id) AS DOUBLE) AS distinct_orders
FROM landed GROUP BY source_file"""

FULL_REFRESH_SQL = "WITH " + EVENTS + """
, batches AS (SELECT source_file, max(tx_seq) AS cutoff FROM events GROUP BY source_file)
, snap_rows AS (SELECT b.source_file, e.order_id FROM batches b JOIN events e
           ON e.tx_seq <= b.cutoff AND e.order_id IS NOT NULL GROUP BY b.source_file, e.order_id)
SELECT 'dim_order' AS model_name, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM events)) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM events))
UNION ALL SELECT 'fact_order_change', (SELECT count(*) FROM events)
UNION ALL SELECT 'dm_open_orders', (SELECT count(*) FROM (SELECT order_id FROM events GROUP BY order_id
                                     HAVING NOT bool_or(coalesce(op = 'D', false))))
UNION ALL SELECT 'dm_order_as_of', (SELECT count(*) FROM snap_rows)"""

REPLAY_BATCHES_SQL = "WITH " + EVENTS + """
, files AS (SELECT source_file AS f, row_number() OVER (ORDER BY source_file) AS n
            FROM (SELECT DISTINCT source_file FROM landed))
, per AS (
  SELECT files.f, files.n, e.* FROM files JOIN events e ON e.source_file <= files.f)
, batches AS (SELECT f, source_file, max(tx_seq) AS cutoff FROM per GROUP BY f, source_file)
, snap_rows AS (SELECT b.f, count(DISTINCT p.order_id) AS rows_b
           FROM batches b JOIN per p ON p.f = b.f AND p.tx_seq <= b.cutoff AND p.order_id IS NOT NULL
           GROUP BY b.f, b.source_file)
SELECT files.f AS batch, files.n AS batch_number,
       (SELECT count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) FROM per WHERE per.f = files.f) AS dim_order,
       (SELECT count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) FROM per WHERE per.f = files.f) AS dim_customer,
       (SELECT count(*) FROM per WHERE per.f = files.f) AS fact_order_change,
       (SELECT count(*) FROM (SELECT order_id FROM per WHERE per.f = files.f GROUP BY order_id
                              HAVING NOT bool_or(coalesce(op = 'D', false)))) AS dm_open_orders,
       (SELECT coalesce(sum(rows_b), 0) FROM snap_rows WHERE snap_rows.f = files.f) AS dm_order_as_of
FROM files"""

RECOVER_INTERRUPTED_LOAD_SQL = """
SELECT source_file, count(*) AS row_count FROM order_change_log
WHERE source_file NOT IN (SELECT source_file FROM loaded_files) GROUP BY source_file"""

PENDING_BATCHES_SQL = """
SELECT stem AS source_file, row_number() OVER (ORDER BY stem) AS queue_position
FROM (SELECT DISTINCT regexp_replace(file_name, '\\.csv$', '') AS stem FROM incoming_lines)
WHERE stem NOT IN (SELECT source_file FROM loaded_files)"""


CLOCK_SKEW_EVENTS_SQL = "WITH " + EVENTS + """
, prev AS (
  SELECT order_id, tx_seq, changed_at,
         lag(tx_seq) OVER w AS p_seq, lag(changed_at) OVER w AS p_at
  FROM events WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY tx_seq)
)
SELECT order_id, tx_seq, changed_at, p_seq AS previous_tx_seq, p_at AS previous_changed_at,
       CAST(epoch_us(p_at) - epoch_us(changed_at) AS DOUBLE) / 1000000 AS skew_seconds
FROM prev WHERE changed_at < p_at"""

STATUS_TRANSITIONS_SQL = "WITH " + EVENTS + """
, prev AS (
  SELECT source_file, status, lag(status) OVER earlier AS p_status, lag(tx_seq) OVER earlier IS NULL AS is_first
  FROM events WHERE order_id IS NOT NULL
  WINDOW earlier AS (PARTITION BY order_id ORDER BY tx_seq)
)
SELECT source_file AS batch, is_first, p_status AS from_status, status AS to_status, count(*) AS events
FROM prev GROUP BY source_file, is_first, p_status, status"""
