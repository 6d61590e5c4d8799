-- Every row's four scaled measures, and the indicators of its side, league and team that are 1.
WITH
measures AS (
    SELECT
        team_id, kickoff, is_train,
        unnest([0, 1, 2, 3]) AS input_index,
        unnest(['deep', 'ppda_att', 'ppda_def', 'npxg']) AS input_name,
        unnest([deep, ppda_att, ppda_def, npxg]) AS input_value
    FROM (${prepare_goal_inputs})
),
categories AS (
    SELECT
        team_id, kickoff, kickoff < '2021-08-01' AS is_train,
        unnest([0, 1, 2]) AS column_no,
        unnest([coalesce(value, 'missing') FOR value IN [h_a, league, team]]) AS level
    FROM (${clean_team_matches})
),
indicators AS (
    SELECT
        column_no, level,
        (3 + row_number() OVER (ORDER BY column_no, level))::INT AS input_index,
        ['h_a', 'league', 'team'][column_no + 1] || '_' || level AS input_name
    FROM categories
    WHERE is_train
    GROUP BY column_no, level
)
SELECT *, (SELECT 4 + count(*) FROM indicators)::INT AS width
FROM (
    SELECT * FROM measures
    UNION ALL
    SELECT team_id, kickoff, is_train, input_index, input_name, 1
    FROM categories
    JOIN indicators USING (column_no, level)
)
