-- Totals and means over a season's matches up to and including each one.
SELECT
    team_id, kickoff, season,
    (count(*) OVER so_far)::INT AS match_no,
    sum(coalesce(pts, 0)::DOUBLE) OVER so_far AS season_points,
    sum(coalesce(scored, 0)::DOUBLE) OVER so_far AS scored_goals_season,
    sum(coalesce(missed, 0)::DOUBLE) OVER so_far AS missed_goals_season,
    avg(coalesce(pts, 0)) OVER so_far AS avg_season_points,
    avg(coalesce(scored, 0)) OVER so_far AS avg_scored_goals_season,
    avg(coalesce(missed, 0)) OVER so_far AS avg_missed_goals_season,
    avg(coalesce(xg, 0)) OVER so_far AS avg_xg_season,
    avg(coalesce(xga, 0)) OVER so_far AS avg_xga_season,
    avg(coalesce(ppda_att, 0)) OVER so_far AS avg_ppda_att,
    avg(coalesce(ppda_def, 0)) OVER so_far AS avg_ppda_def,
    avg(coalesce(ppda_allowed_att, 0)) OVER so_far AS avg_ppda_allowed_att,
    avg(coalesce(ppda_allowed_def, 0)) OVER so_far AS avg_ppda_allowed_def,
    avg(coalesce(deep, 0)) OVER so_far AS avg_deep,
    avg(coalesce(deep_allowed, 0)) OVER so_far AS avg_deep_allowed
FROM (${clean_team_matches})
WINDOW so_far AS (PARTITION BY team_id, season ORDER BY kickoff ROWS UNBOUNDED PRECEDING)
