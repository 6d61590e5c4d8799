-- The outcome and number of every attempt, and whether its url still needs one.
SELECT
    source, fetch_id, url, status,
    CASE WHEN status = 200 THEN 'ok' WHEN status IS NULL THEN 'error' ELSE 'not_ok' END AS outcome,
    (row_number() OVER (same_url ORDER BY fetch_id))::INT AS attempt_no,
    fetch_id = max(fetch_id) OVER same_url AND count(*) FILTER (status = 200) OVER same_url = 0
        AS needs_retry
FROM (SELECT 'league' AS source, * FROM league_pages UNION ALL SELECT 'match', * FROM match_pages)
WINDOW same_url AS (PARTITION BY source, url)
