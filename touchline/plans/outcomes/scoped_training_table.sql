-- Totals, side and label of the processed rows in one league and two seasons.
SELECT
    team_id, kickoff, league, season,
    COLUMNS('^(season_points|scored_goals_season|missed_goals_season)'),
    if(h_a = 'a', 1, 0) AS h_a_a,
    if(h_a = 'h', 1, 0) AS h_a_h,
    least(pts, 2) AS label
FROM (${build_match_features})
WHERE league = 'Open Regional League'
    AND season IN (2015, 2016)
    AND season_points_adv IS NOT NULL
    AND pts >= 0
