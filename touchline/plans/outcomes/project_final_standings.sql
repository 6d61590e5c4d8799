-- Points of the refreshed results, plus the expected points of the fixtures that come after them.
WITH
results AS (
    SELECT *, row_number() OVER (ORDER BY team_id, kickoff) AS row_id FROM (${refresh_team_matches})
),
announced AS (
    SELECT DISTINCT match_id, league FROM fixtures
    QUALIFY announced_at = max(announced_at) OVER (PARTITION BY match_id)
),
to_play AS (
    SELECT *
    FROM (
        WITH team_matches AS (SELECT * FROM results) SELECT * FROM (${predict_fixtures})
    ) AS fixture
    JOIN announced USING (match_id)
    WHERE league IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM results
        WHERE team_id IN (home_team_id, away_team_id) AND results.kickoff >= fixture.kickoff
    )
),
sides AS (
    SELECT league, kickoff, team_id, pts, TRUE AS is_played FROM results
    UNION ALL BY NAME
    SELECT
        league, kickoff, FALSE AS is_played,
        unnest([home_team_id, away_team_id]) AS team_id,
        3 * unnest([p_home_win, p_away_win]) + p_draw AS expected
    FROM to_play
),
teams AS (
    SELECT
        league, (year(kickoff) - (month(kickoff) < 8)::INT)::INT AS season, team_id,
        count(*) FILTER (is_played) AS played,
        coalesce(sum(pts), 0)::BIGINT AS points,
        count(*) FILTER (NOT is_played) AS remaining,
        coalesce(sum(pts), 0) + coalesce(sum(expected), 0) AS projected_points
    FROM sides
    GROUP BY ALL
)
SELECT *, (rank() OVER best_first)::INT AS place
FROM teams
WINDOW best_first AS (PARTITION BY league, season ORDER BY round(projected_points, 6) DESC)
QUALIFY sum(remaining) OVER (PARTITION BY league, season) > 0
