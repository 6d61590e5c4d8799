-- Each team's figures over its earlier matches of the season, and its opponent's.
WITH history AS (
    SELECT
        * EXCLUDE (candidates),
        coalesce(sum(pts) OVER earlier, 0)::DOUBLE AS season_points,
        coalesce(sum(scored) OVER earlier, 0)::DOUBLE AS scored_goals_season,
        coalesce(sum(missed) OVER earlier, 0)::DOUBLE AS missed_goals_season,
        coalesce(avg(coalesce(pts, 0)) OVER earlier, 0) AS avg_season_points,
        coalesce(avg(coalesce(scored, 0)) OVER earlier, 0) AS avg_scored_goals_season,
        coalesce(avg(coalesce(missed, 0)) OVER earlier, 0) AS avg_missed_goals_season,
        coalesce(avg(coalesce(xg, 0)) OVER earlier, 0) AS avg_xg_season,
        coalesce(avg(coalesce(xga, 0)) OVER earlier, 0) AS avg_xga_season,
        coalesce(avg(coalesce(ppda_att, 0)) OVER earlier, 0) AS avg_ppda_att,
        coalesce(avg(coalesce(ppda_def, 0)) OVER earlier, 0) AS avg_ppda_def,
        coalesce(avg(coalesce(ppda_allowed_att, 0)) OVER earlier, 0) AS avg_ppda_allowed_att,
        coalesce(avg(coalesce(ppda_allowed_def, 0)) OVER earlier, 0) AS avg_ppda_allowed_def,
        coalesce(avg(coalesce(deep, 0)) OVER earlier, 0) AS avg_deep,
        coalesce(avg(coalesce(deep_allowed, 0)) OVER earlier, 0) AS avg_deep_allowed,
        coalesce(sum(pts) OVER recent, 0) / 3 AS avgn_points,
        coalesce(sum(scored) OVER recent, 0) / 3 AS avgn_scored_goals,
        coalesce(sum(missed) OVER recent, 0) / 3 AS avgn_missed_goals
    FROM (${clean_team_matches})
    JOIN (${attach_match_ids}) USING (team_id, kickoff)
    WINDOW
        earlier AS (
            PARTITION BY team_id, season ORDER BY kickoff
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        recent AS (
            PARTITION BY team_id, season ORDER BY kickoff ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        )
)
SELECT
    own.* EXCLUDE (opponent_id),
    other.season_points AS season_points_adv,
    other.scored_goals_season AS scored_goals_season_adv,
    other.missed_goals_season AS missed_goals_season_adv,
    other.avg_ppda_att AS avg_ppda_att_adv,
    other.avg_ppda_def AS avg_ppda_def_adv,
    other.avg_ppda_allowed_att AS avg_ppda_allowed_att_adv,
    other.avg_ppda_allowed_def AS avg_ppda_allowed_def_adv,
    other.avg_deep AS avg_deep_adv,
    other.avg_deep_allowed AS avg_deep_allowed_adv,
    other.avgn_points AS avgn_points_adv,
    other.avgn_scored_goals AS avgn_scored_goals_adv,
    other.avgn_missed_goals AS avgn_missed_goals_adv
FROM history AS own
LEFT JOIN history AS other ON other.match_id = own.match_id AND other.team_id = own.opponent_id
