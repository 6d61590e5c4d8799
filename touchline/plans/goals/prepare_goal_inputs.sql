-- Measures filled and scaled, and sides numbered, by the training rows.
WITH
split AS (
    SELECT *, kickoff < '2021-08-01' AS is_train, coalesce(h_a, 'missing') AS level
    FROM (${clean_team_matches})
),
cells AS (
    SELECT
        team_id, kickoff, is_train, level,
        unnest([1, 2, 3, 4]) AS measure,
        unnest([deep, ppda_att, ppda_def, npxg]) AS x
    FROM split
),
scaled AS (
    SELECT
        team_id, kickoff, is_train, level,
        list(coalesce((coalesce(x, mean) - lo) / if(hi = lo, 1, hi - lo), 0) ORDER BY measure) AS v
    FROM cells
    LEFT JOIN (
        SELECT measure, avg(x) AS mean, min(x) AS lo, max(x) AS hi
        FROM cells WHERE is_train GROUP BY measure
    ) USING (measure)
    GROUP BY team_id, kickoff, is_train, level
),
levels AS (
    SELECT level, (row_number() OVER (ORDER BY level) - 1)::INT AS h_a_index
    FROM split WHERE is_train GROUP BY level
)
SELECT
    team_id, kickoff, is_train,
    v[1] AS deep, v[2] AS ppda_att, v[3] AS ppda_def, v[4] AS npxg,
    h_a_index,
    (SELECT count(*) FROM levels)::INT AS h_a_levels
FROM scaled
LEFT JOIN levels USING (level)
