-- The fetches of every stored league's page in every season.
WITH wanted AS (
    SELECT *, 'https://stats.example/league/' || league || '/' || season AS url
    FROM (SELECT DISTINCT league, unnest(range(2014, 2022))::INT AS season FROM team_matches)
)
SELECT
    league, season, url,
    count(fetch_id) AS attempts,
    arg_max_null(status, fetch_id) AS last_status,
    count(*) FILTER (status = 200) > 0 AS fetched
FROM wanted
LEFT JOIN league_pages USING (url)
GROUP BY ALL
