-- Season totals, and one more than the number of teams with more points.
SELECT *, (rank() OVER (PARTITION BY league, season ORDER BY points DESC))::INT AS place
FROM (
    SELECT
        league, season, team_id,
        arg_max(team, kickoff) AS team,
        count(*) AS played,
        sum(coalesce(pts, 0))::BIGINT AS points,
        sum(coalesce(scored, 0))::BIGINT AS scored,
        sum(coalesce(missed, 0))::BIGINT AS missed,
        sum(coalesce(xpts, 0)) AS xpts
    FROM (${clean_team_matches})
    GROUP BY league, season, team_id
)
