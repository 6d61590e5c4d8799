-- One row per current team row and goal-model measure.
SELECT
    league, season,
    unnest(['deep', 'ppda_att', 'ppda_def', 'npxg']) AS measure,
    unnest([deep, ppda_att, ppda_def, npxg]) AS x
FROM (${clean_team_matches})
