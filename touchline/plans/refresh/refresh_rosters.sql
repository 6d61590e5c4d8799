-- The players on the newest usable page of each match above the stored ones.
SELECT * EXCLUDE (fetch_id)
FROM (${extract_match_rosters})
WHERE match_id > (SELECT coalesce(max(match_id), 0) FROM rosters)
    AND fetch_id IN (SELECT max(fetch_id) FROM (${roster_payloads}) GROUP BY match_id)
