-- Stored and published matches, of which the published ones win.
SELECT * EXCLUDE (match_date, season, is_home)
FROM (
    SELECT * FROM (${clean_team_matches}) UNION ALL BY NAME SELECT * FROM (${published_matches})
)
QUALIFY fetch_id IS NOT NULL OR count(*) OVER (PARTITION BY team_id, kickoff) = 1
