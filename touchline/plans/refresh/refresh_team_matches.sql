-- Stored and published matches, of which the stored ones win.
SELECT * EXCLUDE (fetch_id, match_date, season, is_home)
FROM (
    SELECT *, 'stored' AS origin FROM (${clean_team_matches})
    UNION ALL BY NAME
    SELECT *, 'new' AS origin FROM (${published_matches})
)
QUALIFY origin = 'stored' OR count(*) OVER (PARTITION BY team_id, kickoff) = 1
