-- The goal network's squared error against the variance of goals.
SELECT
    league, season,
    count(*) AS n_rows,
    avg((predicted_scored - scored) ** 2) AS mse,
    1 - mse / nullif(var_pop(scored), 0) AS r2
FROM (${clean_team_matches})
JOIN (${explain_results}) USING (team_id, kickoff)
WHERE predicted_scored - scored IS NOT NULL
GROUP BY league, season
