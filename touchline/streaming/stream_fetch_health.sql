-- Attempts counted by source, hour and outcome.
SELECT
    source,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status != 200) AS n_not_ok,
    count(*) FILTER (status IS NULL) AS n_error,
    (n_not_ok + n_error) / count(*) AS failure_share
FROM (SELECT 'league' AS source, * FROM league_pages UNION ALL SELECT 'match', * FROM match_pages)
GROUP BY source, hour_start
