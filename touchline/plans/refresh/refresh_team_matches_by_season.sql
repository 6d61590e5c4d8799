-- The team seasons on each newest page whose first match is not stored.
WITH newest AS (
    SELECT * EXCLUDE (fetch_id)
    FROM (${extract_team_histories})
    WHERE fetch_id IN (
        SELECT max(fetch_id)
        FROM (${league_payloads})
        WHERE variable = 'teamsData' AND json_type(payload) = 'OBJECT'
        GROUP BY league, season
    )
)
SELECT *
FROM newest
SEMI JOIN (
    SELECT * FROM newest ANTI JOIN team_matches USING (league, team_id, kickoff)
    WHERE entry_no = 1 AND kickoff IS NOT NULL
) USING (league, page_season, team_id)
