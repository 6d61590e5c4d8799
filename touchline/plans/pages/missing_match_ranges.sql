-- Every absent id, grouped into runs.
WITH absent AS (
    SELECT id, id - row_number() OVER (ORDER BY id) AS run
    FROM (SELECT unnest(generate_series(1, max(match_id))) AS id FROM rosters)
    WHERE id NOT IN (SELECT match_id FROM rosters)
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS n_ids, count(page_id) AS fetched_ids
FROM absent
LEFT JOIN (
    SELECT DISTINCT try_cast(regexp_extract(url, '/match/(\d+)\z', 1) AS BIGINT) AS page_id
    FROM match_pages
    WHERE status = 200
) ON page_id = id
GROUP BY run
