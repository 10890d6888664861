"""Reference SQL (DuckDB dialect) for the relational health jobs, used as tests of them.

Each statement reads the landing tables as views named after them.
"""

RESOLVED_ENTITY_SPECS = """
SELECT entity,
       CASE WHEN pagination IN ('query', 'body') THEN pagination END AS paging,
       CASE pagination WHEN 'query' THEN 'GET' WHEN 'body' THEN 'POST' END AS verb,
       path,
       CAST(CASE WHEN take IS NULL THEN 100 WHEN take > 0 THEN take END AS INTEGER) AS page_size,
       COALESCE(CAST(json(default_body) AS VARCHAR), '{}') AS default_body,
       pagination IN ('query', 'body') AND (take IS NULL OR take > 0)
         AND (default_body IS NULL OR json_type(default_body) = 'OBJECT') AS usable
FROM entity_specs
"""

FINAL_PAGE_ATTEMPTS = """
WITH landings AS (SELECT DISTINCT * FROM api_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt DESC, fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, page_no) AS attempts
  FROM landings)
SELECT run_id, page_no, page_id, entity, skip, requested, attempt, status, url, body, fetched_at, attempts
FROM ranked WHERE rn = 1
"""

PAGE_GAPS = """
WITH landed AS (SELECT DISTINCT run_id, page_no FROM api_pages),
tops AS (SELECT run_id, max(page_no) AS top FROM landed GROUP BY run_id),
grid AS (SELECT run_id, unnest(range(0, top + 1)) AS page_no FROM tops)
SELECT g.run_id, g.page_no FROM grid g ANTI JOIN landed l USING (run_id, page_no)
"""

RUN_AUDIT_REPORT = """
WITH landings AS (SELECT DISTINCT * FROM api_pages),
final AS (
  SELECT run_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt DESC, fetched_at DESC, page_id DESC) rn
    FROM landings) WHERE rn = 1),
bytes AS (SELECT run_id, COALESCE(sum(octet_length(encode(body))), 0) AS body_bytes FROM final GROUP BY run_id)
SELECT l.run_id, count(*) AS landings, count(DISTINCT page_no) AS pages,
       count(*) FILTER (WHERE status IS NULL OR status BETWEEN 400 AND 599) AS failed_landings,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, any_value(b.body_bytes) AS body_bytes
FROM landings l JOIN bytes b USING (run_id)
GROUP BY l.run_id
"""

DAILY_FETCH_STATS = """
WITH landings AS (SELECT DISTINCT * FROM api_pages)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, entity, count(*) AS landings,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       COALESCE(sum(octet_length(encode(body))), 0) AS body_bytes
FROM landings GROUP BY ALL
"""

RETRY_OUTCOMES = """
WITH landings AS (SELECT DISTINCT * FROM api_pages),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt, fetched_at, page_id) AS first_rn,
            row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt DESC, fetched_at DESC, page_id DESC) AS last_rn,
            count(*) OVER (PARTITION BY run_id, page_no) AS attempts
  FROM landings)
SELECT f.run_id, f.page_no, f.attempts, f.status AS first_status, l.status AS final_status,
       COALESCE(l.status BETWEEN 200 AND 399 AND json_valid(l.body), false) AS recovered,
       epoch(l.fetched_at) - epoch(f.fetched_at) AS wait_seconds
FROM ordered f JOIN ordered l ON f.run_id = l.run_id AND f.page_no = l.page_no AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.attempts > 1
"""
