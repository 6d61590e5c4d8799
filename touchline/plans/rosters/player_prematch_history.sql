-- Each player's sums over their earlier matches of the season.
SELECT
    player_id, match_id, season,
    count(*) OVER earlier AS prior_matches,
    coalesce(sum(sum(minutes)) OVER earlier, 0)::BIGINT AS prior_minutes,
    coalesce(sum(sum(goals)) OVER earlier, 0)::BIGINT AS prior_goals,
    coalesce(sum(sum(assists)) OVER earlier, 0)::BIGINT AS prior_assists,
    coalesce(sum(sum(xg)) OVER earlier, 0) AS prior_xg,
    coalesce(sum(sum(goals)) OVER recent, 0) / 3 AS form_goals
FROM (${dated_appearances})
WHERE player_id IS NOT NULL AND match_date IS NOT NULL
GROUP BY player_id, match_id, match_date, season
WINDOW
    earlier AS (
        PARTITION BY player_id, season ORDER BY match_date, match_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    recent AS (
        PARTITION BY player_id, season ORDER BY match_date, match_id
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
