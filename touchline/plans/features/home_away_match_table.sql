-- The home row and the away row of each match that has just these two.
WITH sides AS (
    SELECT * FROM (${build_match_features}) QUALIFY count(*) OVER (PARTITION BY match_id) = 2
)
SELECT
    h.match_id, h.league, h.season, h.kickoff,
    h.team_id AS home_team_id, a.team_id AS away_team_id,
    h.scored AS home_goals, h.missed AS away_goals,
    h.season_points AS home_points, a.season_points AS away_points,
    h.scored_goals_season AS scored_goals_season_h,
    h.missed_goals_season AS missed_goals_season_h,
    h.avg_ppda_att AS avg_ppda_att_h,
    h.avg_ppda_def AS avg_ppda_def_h,
    h.avg_ppda_allowed_att AS avg_ppda_allowed_att_h,
    h.avg_ppda_allowed_def AS avg_ppda_allowed_def_h,
    h.avg_deep AS avg_deep_h,
    h.avg_deep_allowed AS avg_deep_allowed_h,
    a.scored_goals_season AS scored_goals_season_a,
    a.missed_goals_season AS missed_goals_season_a,
    a.avg_ppda_att AS avg_ppda_att_a,
    a.avg_ppda_def AS avg_ppda_def_a,
    a.avg_ppda_allowed_att AS avg_ppda_allowed_att_a,
    a.avg_ppda_allowed_def AS avg_ppda_allowed_def_a,
    a.avg_deep AS avg_deep_a,
    a.avg_deep_allowed AS avg_deep_allowed_a
FROM sides AS h
JOIN sides AS a ON a.match_id = h.match_id AND a.team_id != h.team_id
WHERE h.h_a = 'h' AND a.h_a = 'a'
