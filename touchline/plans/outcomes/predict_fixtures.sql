-- The form network on each team's last three matches before the announced kickoff.
WITH
scheduled AS (
    SELECT DISTINCT match_id, kickoff, home_team_id, away_team_id
    FROM fixtures
    QUALIFY announced_at = max(announced_at) OVER (PARTITION BY match_id)
        AND kickoff IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
),
last_three AS (
    SELECT side.*, pts, scored, missed
    FROM (
        SELECT *, unnest([home_team_id, away_team_id]) AS team_id, unnest([TRUE, FALSE]) AS at_home
        FROM scheduled
    ) AS side
    LEFT JOIN (${clean_team_matches}) AS played
        ON played.team_id = side.team_id
        AND played.kickoff < side.kickoff
        AND played.season = year(side.kickoff) - (month(side.kickoff) < 8)::INT
    QUALIFY row_number() OVER (PARTITION BY match_id, at_home ORDER BY played.kickoff DESC) <= 3
),
inputs AS (
    SELECT
        'form_net' AS model,
        match_id AS example,
        [
            'avgn_points', 'avgn_scored_goals', 'avgn_missed_goals',
            'avgn_points_adv', 'avgn_scored_goals_adv', 'avgn_missed_goals_adv',
            'h_a_a', 'h_a_h'
        ] AS names,
        [
            coalesce(sum(pts) FILTER (at_home), 0) / 3,
            coalesce(sum(scored) FILTER (at_home), 0) / 3,
            coalesce(sum(missed) FILTER (at_home), 0) / 3,
            coalesce(sum(pts) FILTER (NOT at_home), 0) / 3,
            coalesce(sum(scored) FILTER (NOT at_home), 0) / 3,
            coalesce(sum(missed) FILTER (NOT at_home), 0) / 3,
            0, 1
        ] AS amounts
    FROM last_three
    GROUP BY match_id
)
SELECT
    scheduled.*,
    amounts[1] AS home_form,
    amounts[4] AS away_form,
    1 / list_sum([exp(logit - z[1]) FOR logit IN z]) AS p_away_win,
    1 / list_sum([exp(logit - z[2]) FOR logit IN z]) AS p_draw,
    1 / list_sum([exp(logit - z[3]) FOR logit IN z]) AS p_home_win,
    (list_position(z, list_max(z)) - 1)::INT AS predicted
FROM (${network_outputs})
JOIN inputs USING (example)
JOIN scheduled ON match_id = example
