-- The legacy table. Adding zero times a measure makes a figure null where the measure is.
WITH
numbered AS (
    SELECT
        * EXCLUDE (candidates, opponent_id),
        row_number() OVER (PARTITION BY team_id, season ORDER BY kickoff) AS n,
        count(*) OVER (PARTITION BY team_id, season) AS m
    FROM (${clean_team_matches})
    JOIN (${attach_match_ids}) USING (team_id, kickoff)
),
running AS (
    SELECT
        team_id, kickoff, season, n, m,
        sum(pts) OVER so_far + 0 * pts AS season_points,
        sum(scored) OVER so_far + 0 * scored AS scored_goals_season,
        sum(missed) OVER so_far + 0 * missed AS missed_goals_season,
        sum(pts) OVER so_far / n + 0 * pts AS avg_season_points,
        sum(scored) OVER so_far / n + 0 * scored AS avg_scored_goals_season,
        sum(missed) OVER so_far / n + 0 * missed AS avg_missed_goals_season,
        sum(xg) OVER so_far / n + 0 * xg AS avg_xg_season,
        sum(xga) OVER so_far / n + 0 * xga AS avg_xga_season,
        sum(ppda_att) OVER so_far / n + 0 * ppda_att AS avg_ppda_att,
        sum(ppda_def) OVER so_far / n + 0 * ppda_def AS avg_ppda_def,
        sum(ppda_allowed_att) OVER so_far / n + 0 * ppda_allowed_att AS avg_ppda_allowed_att,
        sum(ppda_allowed_def) OVER so_far / n + 0 * ppda_allowed_def AS avg_ppda_allowed_def,
        sum(deep) OVER so_far / n + 0 * deep AS avg_deep,
        sum(deep_allowed) OVER so_far / n + 0 * deep_allowed AS avg_deep_allowed,
        sum(pts) OVER recent / 3 AS avgn_points,
        sum(scored) OVER recent / 3 AS avgn_scored_goals,
        sum(missed) OVER recent / 3 AS avgn_missed_goals
    FROM numbered
    WINDOW
        so_far AS (PARTITION BY team_id, season ORDER BY kickoff ROWS UNBOUNDED PRECEDING),
        recent AS (PARTITION BY team_id, season ORDER BY kickoff ROWS 2 PRECEDING)
),
legacy AS (
    SELECT
        team_id, kickoff,
        CASE
            WHEN season NOT BETWEEN 2014 AND 2021 THEN NULL
            WHEN n = 1 THEN 0
            WHEN n < m - 1 THEN COLUMNS('^(avg.*|season_points|.*_goals_season)')::DOUBLE
        END AS '\1'
    FROM running
)
SELECT
    * EXCLUDE (n, m),
    if(match_id IS NULL, NULL, season_points) AS season_points_adv,
    if(match_id IS NULL, NULL, scored_goals_season) AS scored_goals_season_adv,
    if(match_id IS NULL, NULL, missed_goals_season) AS missed_goals_season_adv,
    if(match_id IS NULL, NULL, avg_ppda_att) AS avg_ppda_att_adv,
    if(match_id IS NULL, NULL, avg_ppda_def) AS avg_ppda_def_adv,
    if(match_id IS NULL, NULL, avg_ppda_allowed_att) AS avg_ppda_allowed_att_adv,
    if(match_id IS NULL, NULL, avg_ppda_allowed_def) AS avg_ppda_allowed_def_adv,
    if(match_id IS NULL, NULL, avg_deep) AS avg_deep_adv,
    if(match_id IS NULL, NULL, avg_deep_allowed) AS avg_deep_allowed_adv,
    if(match_id IS NULL, NULL, avgn_points) AS avgn_points_adv,
    if(match_id IS NULL, NULL, avgn_scored_goals) AS avgn_scored_goals_adv,
    if(match_id IS NULL, NULL, avgn_missed_goals) AS avgn_missed_goals_adv
FROM numbered
JOIN legacy USING (team_id, kickoff)
