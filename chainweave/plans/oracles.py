"""Reference SQL for the report jobs, for DuckDB over the same tables.

Each statement restates one job's result in plain SQL over views named like
the tables (``rpc_blocks``, ``request_log``, ``block_archive`` ...). The test
suite runs both and compares them row for row; the SQL is deliberately
written differently from the Spark plans (windows and ``DISTINCT ON`` where
the jobs use joins and map-side aggregates) so that the two can disagree.
Jobs whose results need 256-bit arithmetic or protobuf decoding are tested
against Python instead.
"""

from __future__ import annotations

HASH_RE = "'0x[0-9a-fA-F]{64}'"
QTY_RE = "'0x[0-9a-fA-F]{1,64}'"
ADDR_RE = "'0x[0-9a-fA-F]{40}'"


def hexlong(x: str) -> str:
    """BIGINT of a hex quantity; null when malformed or >= 2^63."""
    return f"(CASE WHEN regexp_full_match({x}, {QTY_RE}) THEN try_cast({x} AS BIGINT) END)"


def _ok(x: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({x}, {pattern}), false)"


# Distinct requests and good block replies, shared by most statements.
GOOD_REPLIES_CTE = f"""
req AS (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id),
verdict AS (
  SELECT request_id,
         bool_and({_ok('hash', HASH_RE)} AND {_ok('parent_hash', HASH_RE)} AND {_ok('number', QTY_RE)}
                  AND {_ok('gas_used', QTY_RE)} AND {_ok('timestamp', QTY_RE)}) AS ok
  FROM rpc_blocks GROUP BY request_id),
good_ids AS (
  SELECT v.request_id FROM verdict v JOIN req r ON r.request_id = v.request_id
  WHERE v.ok AND r.error_variant IS NULL AND NOT r.result_null),
good AS (
  SELECT b.*, {hexlong('b.number')} AS block_number, lower(b.hash) AS block_hash
  FROM rpc_blocks b WHERE b.request_id IN (SELECT request_id FROM good_ids)),
chosen AS (
  SELECT * FROM good WHERE "full"
  QUALIFY row_number() OVER (PARTITION BY chain_id, block_number
                             ORDER BY fetched_at DESC, request_id DESC, requested_block DESC) = 1)
"""

# Committed archive rows and the resolved chain.
ARCHIVE_CTE = """
committed AS (
  SELECT a.* FROM block_archive a
  WHERE EXISTS (SELECT 1 FROM publish_log p WHERE p.publish_seq = a.publish_seq AND p.chain_id = a.chain_id)),
canon AS (
  SELECT c.* FROM committed c
  WHERE NOT EXISTS (SELECT 1 FROM publish_log p
                    WHERE p.chain_id = c.chain_id AND p.publish_seq > c.publish_seq AND p.first_block <= c.block_number))
"""

WINDOW_CTE = """
snap AS (
  SELECT s.* FROM saved_links s
  WHERE EXISTS (SELECT 1 FROM publish_log p WHERE p.chain_id = s.chain_id AND p.publish_seq = s.publish_seq)),
win AS (
  SELECT * FROM snap s WHERE s.publish_seq = (SELECT max(publish_seq) FROM snap t WHERE t.chain_id = s.chain_id))
"""

FAILURE_CTE = """
cls AS (
  SELECT *,
    (error_variant IS NOT NULL OR result_null OR deadline_exceeded) AS failed,
    CASE WHEN http_status = 429 THEN 'RateLimitExceeded'
         WHEN http_status BETWEEN 403 AND 503 OR error_variant = 'Unreachable' THEN 'ServerUnavailable'
         WHEN http_status = 400 OR rpc_code BETWEEN -32601 AND -32000 THEN 'UnsupportedRequest'
         WHEN error_variant = 'Decoder' THEN 'Serialization'
         WHEN error_variant = 'InvalidResponse' THEN 'BadData'
         WHEN result_null THEN 'DataNotFound'
         WHEN deadline_exceeded THEN 'Timeout'
         ELSE 'Unknown' END AS error_class
  FROM (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id))
"""

HEADS_CTE = f"""
heads AS (
  SELECT chain_id, max({hexlong('result_hex')}) AS chain_head
  FROM (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id)
  WHERE method = 'eth_blockNumber' AND error_variant IS NULL AND NOT deadline_exceeded
  GROUP BY chain_id)
"""

LOGS_CTE = f"""
served_logs AS (
  SELECT l.* FROM rpc_logs l
  WHERE l.request_id IN (SELECT request_id FROM request_log WHERE method = 'eth_getLogs' AND error_variant IS NULL)),
nlogs AS (
  SELECT chain_id, lower(block_hash) AS block_hash, {hexlong('log_index')} AS log_index,
         {hexlong('block_number')} AS block_number, lower(transaction_hash) AS transaction_hash,
         fetched_at, request_id
  FROM served_logs WHERE block_hash IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chain_id, lower(block_hash), {hexlong('log_index')}
                             ORDER BY fetched_at DESC, request_id DESC) = 1)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


UNPACK_RESPONSES_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT request_id, requested_block, chain_id, block_number, block_hash FROM good
"""

DEDUPE_RESPONSES_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT c.chain_id, c.block_number, c.request_id, c.provider, c.block_hash,
       (SELECT count(*) FROM good g WHERE g."full" AND g.chain_id = c.chain_id AND g.block_number = c.block_number) AS n_copies,
       (SELECT count(DISTINCT g.block_hash) FROM good g
         WHERE g."full" AND g.chain_id = c.chain_id AND g.block_number = c.block_number) AS n_hashes
FROM chosen c
"""

CONCAT_RANGES_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT request_id, chain_id, block_number, block_hash FROM good WHERE "full"
"""

PREVIEW_SINK_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT request_id, any_value(chain_id) AS chain_id, any_value(provider) AS provider, count(*) AS n_blocks,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM good WHERE "full" GROUP BY request_id
"""

CHECK_CONTINUITY_SQL = _with(GOOD_REPLIES_CTE) + """
, ordered AS (
  SELECT request_id, chain_id, block_number,
         lag(block_number) OVER w AS prev_n, lag(block_hash) OVER w AS prev_h, lower(parent_hash) AS parent
  FROM good WHERE "full"
  WINDOW w AS (PARTITION BY request_id ORDER BY block_number, block_hash))
SELECT request_id, any_value(chain_id) AS chain_id, min(block_number) AS first_block, max(block_number) AS last_block,
       count(*) AS n_blocks,
       min(CASE WHEN prev_n IS NOT NULL AND (block_number <> prev_n + 1 OR parent IS DISTINCT FROM prev_h)
                THEN block_number END) IS NULL AS continuous,
       min(CASE WHEN prev_n IS NOT NULL AND (block_number <> prev_n + 1 OR parent IS DISTINCT FROM prev_h)
                THEN block_number END) AS first_break
FROM ordered GROUP BY request_id
"""

PROVIDER_FORK_DISAGREEMENT_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT chain_id, block_number, count(DISTINCT block_hash) AS n_hashes,
       list_sort(list(DISTINCT block_hash)) AS hashes, list_sort(list(DISTINCT provider)) AS providers
FROM good GROUP BY chain_id, block_number HAVING count(DISTINCT block_hash) > 1
"""

SCAN_HEADERS_SQL = _with(GOOD_REPLIES_CTE) + """
SELECT chain_id, block_number, block_hash, lower(parent_hash) AS parent_hash, 0 AS n_transactions, 0 AS n_logs
FROM good WHERE NOT "full"
QUALIFY row_number() OVER (PARTITION BY chain_id, block_number
                           ORDER BY fetched_at DESC, request_id DESC, requested_block DESC) = 1
"""

REBUILD_LINKS_SQL = _with(GOOD_REPLIES_CTE) + """
, hdr AS (
  SELECT chain_id, block_number, block_hash FROM good WHERE NOT "full"
  QUALIFY row_number() OVER (PARTITION BY chain_id, block_number
                             ORDER BY fetched_at DESC, request_id DESC, requested_block DESC) = 1)
SELECT h.chain_id, h.block_number, h.block_hash, coalesce(b.block_hash, '') AS parent_hash
FROM hdr h LEFT JOIN hdr b ON b.chain_id = h.chain_id AND b.block_number = h.block_number - 1
"""

CANONICAL_CHAIN_SQL = _with(ARCHIVE_CTE) + """
SELECT chain_id, block_number, hash, parent_hash, block_partition, publish_seq FROM canon
"""

COMMITTED_ARCHIVE_ROWS_SQL = _with(ARCHIVE_CTE) + """
SELECT chain_id, block_number, block_partition, hash, parent_hash, created_at, publish_seq FROM committed
"""

TO_LINKS_SQL = """
SELECT chain_id, block_number, hash AS block_hash, parent_hash, publish_seq FROM block_archive
"""

FLAG_ORPHANS_SQL = _with(ARCHIVE_CTE) + """
SELECT c.chain_id, c.block_number, c.hash, c.publish_seq, coalesce(k.hash = c.hash, false) AS on_chain
FROM committed c LEFT JOIN canon k ON k.chain_id = c.chain_id AND k.block_number = c.block_number
"""

DUPLICATE_HEIGHTS_SQL = _with(ARCHIVE_CTE) + """
SELECT chain_id, block_number, count(*) AS n_rows, count(DISTINCT hash) AS n_hashes,
       CASE WHEN count(DISTINCT hash) = 1 THEN 'replay' ELSE 'fork' END AS kind
FROM committed GROUP BY chain_id, block_number HAVING count(*) > 1
"""

ORPHANED_BLOCKS_SQL = _with(ARCHIVE_CTE) + """
SELECT c.chain_id, c.block_number, c.hash, min(c.publish_seq) AS first_seq, count(*) AS n_rows,
       any_value(k.hash) AS replaced_by
FROM committed c LEFT JOIN canon k ON k.chain_id = c.chain_id AND k.block_number = c.block_number
WHERE k.hash IS DISTINCT FROM c.hash
GROUP BY c.chain_id, c.block_number, c.hash
"""

ARCHIVE_GAPS_SQL = _with(ARCHIVE_CTE) + """
, h AS (SELECT DISTINCT chain_id, block_number FROM canon),
nxt AS (SELECT chain_id, block_number, lead(block_number) OVER (PARTITION BY chain_id ORDER BY block_number) AS nb FROM h)
SELECT chain_id, block_number + 1 AS gap_start, nb - 1 AS gap_end, nb - block_number - 1 AS n_missing
FROM nxt WHERE nb > block_number + 1
"""

CHAIN_BOUNDS_SQL = _with(ARCHIVE_CTE) + """
SELECT chain_id, min(block_number) AS tail, max(block_number) AS head, arg_max(hash, block_number) AS head_hash,
       count(*) AS n_links, max(block_number) + 1 AS resume_from
FROM canon GROUP BY chain_id
"""

RETAIN_TAIL_SQL = _with(ARCHIVE_CTE) + """
SELECT chain_id, block_number, hash AS block_hash, parent_hash FROM canon
QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY block_number DESC) <= 200
"""

LOAD_CHECKPOINT_SQL = _with(WINDOW_CTE) + """
SELECT chain_id, block_number, block_hash, parent_hash, publish_seq FROM win
"""

CHECKPOINT_CONSISTENCY_SQL = _with(ARCHIVE_CTE, WINDOW_CTE) + """
, m AS (
  SELECT w.chain_id, w.block_number, coalesce(lower(w.block_hash) = lower(k.hash), false) AS ok,
         max(w.block_number) OVER (PARTITION BY w.chain_id) AS head
  FROM win w LEFT JOIN canon k ON k.chain_id = w.chain_id AND k.block_number = w.block_number)
SELECT chain_id, count(*) AS n_links, count(*) FILTER (WHERE ok) AS n_matching, max(head) AS head,
       bool_or(ok AND block_number = head) AS head_matches, count(*) = count(*) FILTER (WHERE ok) AS consistent
FROM m GROUP BY chain_id
"""

MATCH_CHAIN_SQL = _with(GOOD_REPLIES_CTE, WINDOW_CTE) + """
SELECT c.chain_id, c.block_number, c.block_hash,
       EXISTS (SELECT 1 FROM win w WHERE w.chain_id = c.chain_id AND w.block_number = c.block_number
               AND lower(w.block_hash) = c.block_hash) AS on_chain,
       EXISTS (SELECT 1 FROM win w WHERE w.chain_id = c.chain_id AND w.block_number = c.block_number - 1
               AND lower(w.block_hash) = lower(c.parent_hash)) AS parent_on_chain
FROM chosen c
"""

RECOVER_FORK_SQL = _with(GOOD_REPLIES_CTE, WINDOW_CTE) + """
, hdr AS (
  SELECT chain_id, block_number, block_hash FROM good WHERE NOT "full"
  QUALIFY row_number() OVER (PARTITION BY chain_id, block_number
                             ORDER BY fetched_at DESC, request_id DESC, requested_block DESC) = 1),
bounds AS (SELECT chain_id, min(block_number) AS tail, max(block_number) AS head FROM win GROUP BY chain_id),
diff AS (
  SELECT w.chain_id, w.block_number, lower(w.block_hash) AS old_hash, h.block_hash AS new_hash
  FROM win w JOIN hdr h ON h.chain_id = w.chain_id AND h.block_number = w.block_number
  WHERE lower(w.block_hash) <> h.block_hash
  QUALIFY row_number() OVER (PARTITION BY w.chain_id ORDER BY w.block_number) = 1)
SELECT d.chain_id, d.block_number AS fork_height, d.old_hash, d.new_hash, b.head - d.block_number + 1 AS depth,
       CASE WHEN d.block_number > b.tail + 1 THEN 'Reorg' ELSE 'ReorgTooDeep' END AS verdict
FROM diff d JOIN bounds b USING (chain_id)
"""

CLASSIFY_FAILURES_SQL = _with(FAILURE_CTE) + """
SELECT request_id, provider, chain_id, method, error_class FROM cls WHERE failed
"""

REQUEST_COUNTS_SQL = _with(FAILURE_CTE) + """
SELECT provider, method, node_type, CASE WHEN failed THEN error_class ELSE 'ok' END AS status, count(*) AS n_requests
FROM cls GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH d AS (
  SELECT task_type, duration_s FROM (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id)
  UNION ALL SELECT 'publish', duration_s FROM publish_log),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'inf'::DOUBLE]) AS le)
SELECT d.task_type, b.le, count(*) FILTER (WHERE d.duration_s <= b.le) AS cumulative_count,
       (SELECT count(*) FROM d x WHERE x.task_type = d.task_type) AS total_count,
       (SELECT sum(duration_s) FROM d x WHERE x.task_type = d.task_type) AS total_sum
FROM d CROSS JOIN b GROUP BY d.task_type, b.le
"""

PROVIDER_CAPABILITIES_SQL = _with(FAILURE_CTE) + """
SELECT p.provider, p.chain_id,
  coalesce(bool_or(c.method = 'eth_getBlockByNumber'), false) AS light,
  coalesce(bool_or(c.method = 'eth_getLogs'), false) AS archive,
  coalesce(bool_or(c.method = 'eth_chainId' AND c.result_hex IS NOT NULL), false) AS has_chain_id,
  (coalesce(bool_or(c.method = 'eth_getBlockByNumber'), false) OR coalesce(bool_or(c.method = 'eth_getLogs'), false))
    AND coalesce(bool_or(c.method = 'eth_chainId' AND c.result_hex IS NOT NULL), false) AS usable
FROM providers p LEFT JOIN cls c ON c.provider = p.provider AND NOT c.failed
GROUP BY p.provider, p.chain_id
"""

CHAIN_ID_AGREEMENT_SQL = _with(FAILURE_CTE) + f"""
, caps AS (
  SELECT p.provider, p.chain_id,
    coalesce(bool_or(c.method IN ('eth_getBlockByNumber', 'eth_getLogs')), false)
      AND coalesce(bool_or(c.method = 'eth_chainId' AND c.result_hex IS NOT NULL), false) AS usable
  FROM providers p LEFT JOIN cls c ON c.provider = p.provider AND NOT c.failed
  GROUP BY p.provider, p.chain_id),
rep AS (
  SELECT DISTINCT provider, {hexlong('result_hex')} AS reported_id FROM cls
  WHERE NOT failed AND method = 'eth_chainId' AND {hexlong('result_hex')} IS NOT NULL)
SELECT k.chain_id,
  count(DISTINCT k.provider) FILTER (WHERE k.usable) AS n_usable,
  list_sort(coalesce(list(DISTINCT r.reported_id) FILTER (WHERE k.usable AND r.reported_id IS NOT NULL), [])) AS reported_ids,
  (count(DISTINCT k.provider) FILTER (WHERE k.usable) > 0
    AND count(DISTINCT r.reported_id) FILTER (WHERE k.usable) = 1
    AND min(r.reported_id) FILTER (WHERE k.usable) = k.chain_id) AS agreed,
  list_sort(coalesce(list(DISTINCT k.provider) FILTER (WHERE r.reported_id <> k.chain_id), [])) AS mismatched_providers
FROM caps k LEFT JOIN rep r ON r.provider = k.provider
GROUP BY k.chain_id
"""

PROVIDER_ERROR_RATES_SQL = _with(FAILURE_CTE) + """
, top AS (
  SELECT provider, method, error_class FROM cls WHERE failed GROUP BY provider, method, error_class
  QUALIFY row_number() OVER (PARTITION BY provider, method ORDER BY count(*) DESC, error_class) = 1)
SELECT c.provider, c.method, count(*) AS n_requests, count(*) FILTER (WHERE c.failed) AS n_failures,
       (count(*) FILTER (WHERE c.failed))::DOUBLE / count(*) AS failure_rate,
       any_value(t.error_class) AS top_error_class, avg(c.duration_s) AS mean_duration_s
FROM cls c LEFT JOIN top t ON t.provider = c.provider AND t.method = c.method
GROUP BY c.provider, c.method
"""

PROVIDER_LAG_SQL = _with(GOOD_REPLIES_CTE, HEADS_CTE) + """
, served AS (SELECT provider, max(block_number) AS served_head FROM good WHERE "full" GROUP BY provider),
nulls AS (SELECT provider, count(*) AS n FROM req WHERE result_null GROUP BY provider)
SELECT p.provider, p.chain_id, s.served_head, h.chain_head, h.chain_head - s.served_head AS lag,
       coalesce(n.n, 0) AS n_null_replies
FROM providers p LEFT JOIN served s USING (provider) LEFT JOIN heads h USING (chain_id) LEFT JOIN nulls n USING (provider)
"""

INGEST_PROGRESS_SQL = _with(GOOD_REPLIES_CTE, HEADS_CTE) + """
, chains AS (SELECT chain_id FROM request_log UNION SELECT chain_id FROM good UNION SELECT chain_id FROM publish_log),
dl AS (SELECT chain_id, max(block_number) AS last_downloaded, count(*) AS downloaded_blocks FROM good WHERE "full" GROUP BY chain_id),
pb AS (SELECT chain_id, min(first_block) AS start_block, arg_max(last_block, publish_seq) AS last_published,
              sum(n_blocks)::BIGINT AS published_blocks FROM publish_log GROUP BY chain_id)
SELECT c.chain_id, pb.start_block, h.chain_head, dl.last_downloaded, dl.downloaded_blocks, pb.last_published,
       pb.published_blocks
FROM chains c LEFT JOIN pb USING (chain_id) LEFT JOIN heads h USING (chain_id) LEFT JOIN dl USING (chain_id)
"""

LABEL_CHAINS_SQL = """
SELECT DISTINCT chain_id,
  CASE chain_id WHEN 1 THEN 'ethereum' WHEN 10 THEN 'optimism' WHEN 56 THEN 'bsc' WHEN 137 THEN 'polygon'
                WHEN 250 THEN 'fantom' WHEN 42161 THEN 'arbitrum' WHEN 43114 THEN 'avalanche'
                ELSE 'evm-unknown' END AS network
FROM request_log
"""

PENDING_BLOCKS_SQL = _with(WINDOW_CTE, HEADS_CTE) + """
, ck AS (SELECT chain_id, max(block_number) AS ck_head FROM win GROUP BY chain_id),
chains AS (SELECT DISTINCT chain_id FROM request_log)
SELECT c.chain_id, coalesce(ck.ck_head + 1, 0) AS from_block, h.chain_head AS to_block,
       greatest(h.chain_head - coalesce(ck.ck_head + 1, 0) + 1, 0) AS n_pending
FROM chains c LEFT JOIN ck USING (chain_id) LEFT JOIN heads h USING (chain_id)
"""

GROUP_LOGS_SQL = f"""
SELECT request_id, lower(block_hash) AS block_hash, any_value(chain_id) AS chain_id, count(*)::INTEGER AS n_logs,
       list_sort(list({hexlong('log_index')})) AS log_indexes
FROM rpc_logs
WHERE block_hash IS NOT NULL
  AND request_id IN (SELECT request_id FROM request_log WHERE method = 'eth_getLogs' AND error_variant IS NULL)
GROUP BY request_id, lower(block_hash)
"""

SCAN_LOGS_SQL = f"""
WITH reqs AS (
  SELECT DISTINCT ON (request_id) * FROM request_log
  WHERE method = 'eth_getLogs' AND error_variant IS NULL AND first_block IS NOT NULL AND last_block IS NOT NULL
  ORDER BY request_id),
cover AS (SELECT chain_id, request_id, started_at, unnest(range(first_block, last_block + 1)) AS h FROM reqs),
best AS (
  SELECT chain_id, h, request_id FROM cover
  QUALIFY row_number() OVER (PARTITION BY chain_id, h ORDER BY started_at DESC, request_id DESC) = 1)
SELECT DISTINCT l.chain_id, {hexlong('l.block_number')} AS block_number, {hexlong('l.log_index')} AS log_index,
       lower(l.block_hash) AS block_hash, lower(l.transaction_hash) AS transaction_hash, lower(l.address) AS address
FROM rpc_logs l JOIN best b ON b.request_id = l.request_id AND b.chain_id = l.chain_id
                           AND b.h = {hexlong('l.block_number')}
"""

ASSEMBLE_BLOCKS_SQL = _with(GOOD_REPLIES_CTE, LOGS_CTE) + """
, hdr AS (
  SELECT chain_id, block_hash, block_number, "full" FROM good
  QUALIFY row_number() OVER (PARTITION BY chain_id, block_hash
                             ORDER BY fetched_at DESC, request_id DESC, requested_block DESC) = 1)
SELECT h.chain_id, h.block_hash, h.block_number, count(l.block_hash)::INTEGER AS n_logs,
       coalesce(list_sort(list(l.log_index) FILTER (WHERE l.block_hash IS NOT NULL)), []) AS log_indexes
FROM hdr h LEFT JOIN nlogs l ON l.chain_id = h.chain_id AND l.block_hash = h.block_hash
WHERE h."full"
GROUP BY h.chain_id, h.block_hash, h.block_number
"""

OFF_CHAIN_LOGS_SQL = _with(GOOD_REPLIES_CTE, LOGS_CTE) + """
SELECT l.chain_id, l.block_number, l.block_hash, l.log_index, c.block_hash AS chosen_hash
FROM nlogs l JOIN chosen c ON c.chain_id = l.chain_id AND c.block_number = l.block_number
WHERE c.block_hash <> l.block_hash
"""

CANONICALIZE_HEX_SQL = f"""
WITH raw AS (
  SELECT "from" AS raw FROM rpc_transactions UNION SELECT "to" FROM rpc_transactions
  UNION SELECT address FROM rpc_logs UNION SELECT miner FROM rpc_blocks)
SELECT raw, CASE WHEN regexp_full_match(raw, {ADDR_RE}) THEN lower(raw) END AS canonical,
       regexp_full_match(raw, {ADDR_RE}) AS valid
FROM raw WHERE raw IS NOT NULL
"""

REORG_HISTORY_SQL = _with(ARCHIVE_CTE) + """
, pl AS (SELECT *, lag(last_block) OVER (PARTITION BY chain_id ORDER BY publish_seq) AS prev_last FROM publish_log),
rb AS (SELECT chain_id, publish_seq, first_block AS fork_height, prev_last - first_block + 1 AS depth, prev_last
       FROM pl WHERE first_block <= prev_last),
hs AS (SELECT chain_id, publish_seq, unnest(range(fork_height, prev_last + 1)) AS h FROM rb),
cmp AS (
  SELECT hs.chain_id, hs.publish_seq, hs.h,
    (SELECT c.hash FROM committed c WHERE c.chain_id = hs.chain_id AND c.block_number = hs.h
       AND c.publish_seq = hs.publish_seq) AS new_hash,
    (SELECT arg_max(c.hash, c.publish_seq) FROM committed c WHERE c.chain_id = hs.chain_id AND c.block_number = hs.h
       AND c.publish_seq < hs.publish_seq) AS old_hash
  FROM hs)
SELECT rb.chain_id, rb.publish_seq, rb.fork_height, rb.depth,
  coalesce((SELECT count(*) FROM cmp WHERE cmp.publish_seq = rb.publish_seq AND cmp.chain_id = rb.chain_id
              AND (cmp.new_hash IS NULL OR (cmp.old_hash IS NOT NULL AND cmp.new_hash <> cmp.old_hash))), 0) AS n_changed,
  coalesce((SELECT count(*) FROM cmp WHERE cmp.publish_seq = rb.publish_seq AND cmp.chain_id = rb.chain_id
              AND (cmp.new_hash IS NULL OR (cmp.old_hash IS NOT NULL AND cmp.new_hash <> cmp.old_hash))), 0) = 0 AS replay
FROM rb
"""


PROVIDER_HEALTH_BY_HOUR_SQL = _with(FAILURE_CTE) + """
SELECT provider, method, (epoch_us(started_at) // 3600000000) * 3600 AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE failed) AS n_failures,
       (count(*) FILTER (WHERE failed))::DOUBLE / count(*) AS failure_rate, avg(duration_s) AS mean_duration_s
FROM cls GROUP BY ALL
"""


# Each row lives from its own commit until the first later one that starts at or below its height.
ARCHIVE_CHANGE_FEED_SQL = f"""
WITH {ARCHIVE_CTE},
life AS (
  SELECT DISTINCT c.chain_id, c.block_number, c.hash, c.publish_seq AS born,
         (SELECT min(p.publish_seq) FROM publish_log p
          WHERE p.chain_id = c.chain_id AND p.publish_seq > c.publish_seq AND p.first_block <= c.block_number) AS died
  FROM committed c),
up AS (SELECT chain_id, born AS publish_seq, block_number, hash FROM life),
down AS (SELECT chain_id, died AS publish_seq, block_number, hash FROM life WHERE died IS NOT NULL)
SELECT *, 'added' AS change FROM (SELECT * FROM up EXCEPT SELECT * FROM down)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM down EXCEPT SELECT * FROM up)
"""

# Every height is listed, given its reasons, and numbered so that neighbours with equal ones fall together.
REFETCH_PLAN_SQL = f"""
WITH {GOOD_REPLIES_CTE}, {FAILURE_CTE},
head AS (SELECT chain_id, max({hexlong('result_hex')}) AS h FROM req
         WHERE method = 'eth_blockNumber' AND error_variant IS NULL AND NOT deadline_exceeded GROUP BY chain_id),
span AS (SELECT c.chain_id, min(block_number) AS lo, greatest(max(block_number), max(h)) AS hi FROM chosen c LEFT JOIN head USING (chain_id) GROUP BY c.chain_id),
heights AS (SELECT chain_id, unnest(generate_series(lo, hi)) AS n FROM span),
reply AS (
  SELECT h.chain_id, h.n, c.request_id FROM heights h JOIN cls c
    ON c.chain_id = h.chain_id AND c.method = 'eth_getLogs' AND NOT c.failed AND h.n BETWEEN c.first_block AND c.last_block
  QUALIFY row_number() OVER (PARTITION BY h.chain_id, h.n ORDER BY c.started_at DESC, c.request_id DESC) = 1),
attached AS (SELECT DISTINCT l.chain_id, lower(l.block_hash) AS bh FROM rpc_logs l JOIN req r ON r.request_id = l.request_id
             WHERE r.method = 'eth_getLogs' AND r.error_variant IS NULL),
reasons AS (
  SELECT h.chain_id, h.n, CASE WHEN c.hash IS NULL THEN ['missing'] ELSE list_filter([
    CASE WHEN EXISTS (SELECT 1 FROM rpc_logs l WHERE l.request_id = r.request_id AND l.chain_id = h.chain_id AND {hexlong('l.block_number')} = h.n
                      AND lower(l.block_hash) <> lower(c.hash)) THEN 'fork_logs' END,
    CASE WHEN regexp_matches(c.logs_bloom, '^0x.*[1-9a-fA-F]') AND NOT EXISTS
         (SELECT 1 FROM attached a WHERE a.chain_id = h.chain_id AND a.bh = lower(c.hash)) THEN 'lost_logs' END,
    CASE WHEN EXISTS (SELECT 1 FROM (SELECT unnest(c.transactions) AS x) WHERE x IS NOT NULL AND lower(x) NOT IN
         (SELECT lower(t.hash) FROM rpc_transactions t WHERE t.request_id = c.request_id)) THEN 'lost_transactions' END,
    CASE WHEN r.request_id IS NULL THEN 'no_log_reply' END,
    CASE WHEN lower(c.parent_hash) <> lower(b.hash) THEN 'unlinked' END], lambda x: x IS NOT NULL) END AS reasons
  FROM heights h LEFT JOIN chosen c ON c.chain_id = h.chain_id AND c.block_number = h.n
  LEFT JOIN chosen b ON b.chain_id = h.chain_id AND b.block_number = h.n - 1
  LEFT JOIN reply r ON r.chain_id = h.chain_id AND r.n = h.n)
SELECT chain_id, min(n) AS first_block, max(n) AS last_block, reasons
FROM (SELECT *, n - row_number() OVER (PARTITION BY chain_id, reasons ORDER BY n) AS run FROM reasons WHERE len(reasons) > 0)
GROUP BY chain_id, reasons, run
"""


def oracle_statements() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "unpack_responses": UNPACK_RESPONSES_SQL,
        "dedupe_responses": DEDUPE_RESPONSES_SQL,
        "concat_ranges": CONCAT_RANGES_SQL,
        "preview_sink": PREVIEW_SINK_SQL,
        "check_continuity": CHECK_CONTINUITY_SQL,
        "provider_fork_disagreement": PROVIDER_FORK_DISAGREEMENT_SQL,
        "scan_headers": SCAN_HEADERS_SQL,
        "rebuild_links": REBUILD_LINKS_SQL,
        "canonical_chain": CANONICAL_CHAIN_SQL,
        "committed_archive_rows": COMMITTED_ARCHIVE_ROWS_SQL,
        "to_links": TO_LINKS_SQL,
        "flag_orphans": FLAG_ORPHANS_SQL,
        "duplicate_heights": DUPLICATE_HEIGHTS_SQL,
        "orphaned_blocks": ORPHANED_BLOCKS_SQL,
        "archive_gaps": ARCHIVE_GAPS_SQL,
        "chain_bounds": CHAIN_BOUNDS_SQL,
        "retain_tail": RETAIN_TAIL_SQL,
        "load_checkpoint": LOAD_CHECKPOINT_SQL,
        "checkpoint_consistency": CHECKPOINT_CONSISTENCY_SQL,
        "match_chain": MATCH_CHAIN_SQL,
        "classify_failures": CLASSIFY_FAILURES_SQL,
        "request_counts": REQUEST_COUNTS_SQL,
        "latency_histogram": LATENCY_HISTOGRAM_SQL,
        "provider_capabilities": PROVIDER_CAPABILITIES_SQL,
        "chain_id_agreement": CHAIN_ID_AGREEMENT_SQL,
        "provider_error_rates": PROVIDER_ERROR_RATES_SQL,
        "provider_lag": PROVIDER_LAG_SQL,
        "ingest_progress": INGEST_PROGRESS_SQL,
        "label_chains": LABEL_CHAINS_SQL,
        "pending_blocks": PENDING_BLOCKS_SQL,
        "group_logs": GROUP_LOGS_SQL,
        "scan_logs": SCAN_LOGS_SQL,
        "assemble_blocks": ASSEMBLE_BLOCKS_SQL,
        "off_chain_logs": OFF_CHAIN_LOGS_SQL,
        "canonicalize_hex": CANONICALIZE_HEX_SQL,
        "reorg_history": REORG_HISTORY_SQL,
        "archive_change_feed": ARCHIVE_CHANGE_FEED_SQL,
        "refetch_plan": REFETCH_PLAN_SQL,
        "provider_health_by_hour": PROVIDER_HEALTH_BY_HOUR_SQL,
    }
