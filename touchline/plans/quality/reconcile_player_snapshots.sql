-- Season goals by the snapshots and by the rosters.
WITH
by_snapshot AS (
    SELECT league, season, player_id, sum(coalesce(goals, 0))::BIGINT AS snapshot_goals
    FROM (SELECT DISTINCT * FROM player_seasons WHERE player_id IS NOT NULL)
    GROUP BY ALL
),
by_roster AS (
    SELECT league, season, player_id, sum(coalesce(goals, 0))::BIGINT AS roster_goals
    FROM (SELECT DISTINCT * FROM rosters WHERE player_id IS NOT NULL)
    JOIN (SELECT DISTINCT match_id, team_id, league, season FROM (${build_match_features}))
        USING (match_id, team_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN snapshot_goals = roster_goals THEN 'equal'
        WHEN snapshot_goals != roster_goals THEN 'different'
        WHEN roster_goals IS NULL THEN 'snapshot_only'
        ELSE 'roster_only'
    END AS verdict
FROM by_snapshot
FULL JOIN by_roster USING (league, season, player_id)
