-- The match pages that hold a valid roster object.
SELECT fetch_id, match_id, date_text, home_score, away_score, try_cast(json_text AS JSON) AS payload
FROM (${extract_script_payloads})
JOIN (${extract_match_headers}) USING (fetch_id)
WHERE source = 'match' AND variable = 'rostersData' AND json_type(payload) = 'OBJECT'
