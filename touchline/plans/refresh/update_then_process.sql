-- The processed table, with the refreshed stores in place of the stored tables.
WITH
refreshed_results AS (SELECT *, row_number() OVER () AS row_id FROM (${refresh_team_matches})),
refreshed_rosters AS (SELECT * FROM rosters UNION ALL BY NAME SELECT * FROM (${refresh_rosters}))
SELECT *
FROM (
    WITH
    team_matches AS (SELECT * FROM refreshed_results),
    rosters AS (SELECT * FROM refreshed_rosters)
    SELECT * FROM (${build_match_features})
)
