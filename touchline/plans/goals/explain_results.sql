-- The goal network on each row as it stands and as seen from the other side.
WITH
inputs AS (
    SELECT
        'goal_net' AS model,
        {team_id: team_id, kickoff: kickoff, is_own: is_own} AS example,
        ['deep', 'ppda_att', 'ppda_def', 'npxg', 'h_a_a', 'h_a_h'] AS names,
        [deep, ppda_att, ppda_def, npxg, if(h_a = 'a', 1, 0), if(h_a = 'h', 1, 0)] AS amounts
    FROM (
        SELECT *, TRUE AS is_own FROM (${clean_team_matches})
        UNION ALL BY NAME
        SELECT *, FALSE AS is_own FROM (${swap_perspective})
    )
    WHERE deep + ppda_att + ppda_def + npxg IS NOT NULL
),
predictions AS (
    SELECT
        example.team_id, example.kickoff,
        max(z[1]) FILTER (example.is_own) AS predicted_scored,
        max(z[1]) FILTER (NOT example.is_own) AS predicted_missed
    FROM (${network_outputs})
    GROUP BY ALL
)
SELECT
    team_id, kickoff, predicted_scored, predicted_missed,
    CASE
        WHEN abs(predicted_scored - predicted_missed) <= 0.5 THEN 'd'
        WHEN predicted_scored > predicted_missed THEN 'w'
        WHEN predicted_scored < predicted_missed THEN 'l'
    END AS predicted_result,
    ['l', 'd', 'w'][sign(scored - missed) + 2] AS actual_result,
    predicted_result = actual_result AS agrees
FROM (${clean_team_matches})
LEFT JOIN predictions USING (team_id, kickoff)
