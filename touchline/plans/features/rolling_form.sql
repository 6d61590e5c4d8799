-- Three-match form after every match, and that of the match before.
SELECT
    *,
    lag(points_after, 1, 0) OVER in_order AS points_before,
    lag(scored_after, 1, 0) OVER in_order AS scored_before,
    lag(missed_after, 1, 0) OVER in_order AS missed_before
FROM (
    SELECT
        team_id, kickoff, season,
        sum(coalesce(pts, 0)) OVER recent / 3 AS points_after,
        sum(coalesce(scored, 0)) OVER recent / 3 AS scored_after,
        sum(coalesce(missed, 0)) OVER recent / 3 AS missed_after
    FROM (${clean_team_matches})
    WINDOW recent AS (PARTITION BY team_id, season ORDER BY kickoff ROWS 2 PRECEDING)
)
WINDOW in_order AS (PARTITION BY team_id, season ORDER BY kickoff)
