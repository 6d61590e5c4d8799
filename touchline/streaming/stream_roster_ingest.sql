-- The players on the newest usable page of each match.
SELECT * EXCLUDE (fetch_id)
FROM (${extract_match_rosters})
WHERE fetch_id IN (SELECT max(fetch_id) FROM (${roster_payloads}) GROUP BY match_id)
