-- The logits of both saved networks for every processed row with an opponent.
WITH inputs AS (
    SELECT
        unnest(['form_net', 'totals_net']) AS model,
        {team_id: team_id, kickoff: kickoff, league: league, season: season, pts: pts} AS example,
        [
            'avgn_points', 'avgn_scored_goals', 'avgn_missed_goals',
            'avgn_points_adv', 'avgn_scored_goals_adv', 'avgn_missed_goals_adv',
            'season_points', 'scored_goals_season', 'missed_goals_season',
            'season_points_adv', 'scored_goals_season_adv', 'missed_goals_season_adv',
            'h_a_a', 'h_a_h'
        ] AS names,
        [
            avgn_points, avgn_scored_goals, avgn_missed_goals,
            avgn_points_adv, avgn_scored_goals_adv, avgn_missed_goals_adv,
            season_points, scored_goals_season, missed_goals_season,
            season_points_adv, scored_goals_season_adv, missed_goals_season_adv,
            if(h_a = 'a', 1, 0), is_home
        ] AS amounts
    FROM (${build_match_features})
    WHERE avgn_points_adv IS NOT NULL
)
SELECT
    model, example.team_id, example.kickoff, example.league, example.season, z,
    if(example.pts >= 0, least(example.pts, 2), NULL) AS label,
    (list_position(z, list_max(z)) - 1)::INT AS predicted,
    list_max(z) + ln(list_sum([exp(logit - list_max(z)) FOR logit IN z])) AS log_sum
FROM (${network_outputs})
