-- The saved win classifier's loss and accuracy.
WITH inputs AS (
    SELECT
        'win_net' AS model,
        {team_id: team_id, kickoff: kickoff, season: season, y: wins} AS example,
        ['deep', 'ppda_att', 'ppda_def', 'npxg', 'h_a_a', 'h_a_h'] AS names,
        [deep, ppda_att, ppda_def, npxg, if(h_a = 'a', 1, 0), is_home] AS amounts
    FROM (${clean_team_matches})
    WHERE wins IN (0, 1) AND deep + ppda_att + ppda_def + npxg IS NOT NULL
)
SELECT
    season,
    count(*) AS n_rows,
    avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
    avg(((p > 0.5) = (y = 1))::INT) AS accuracy
FROM (
    SELECT example.season, example.y, least(greatest(1 / (1 + exp(-z[1])), 1e-15), 1 - 1e-15) AS p
    FROM (${network_outputs})
)
GROUP BY season
