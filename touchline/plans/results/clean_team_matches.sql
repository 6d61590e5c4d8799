-- The last load of every team and kickoff.
SELECT
    * EXCLUDE (row_id),
    kickoff::DATE AS match_date,
    (year(kickoff) - (month(kickoff) < 8)::INT)::INT AS season,
    coalesce(h_a = 'h', FALSE)::INT AS is_home
FROM (${finite_team_loads})
WHERE row_id IN (
    SELECT max(row_id) FROM team_matches WHERE kickoff IS NOT NULL GROUP BY team_id, kickoff
)
