-- Points in a team's five previous meetings with the same opponent.
SELECT
    team_id, kickoff, opponent_id,
    (count(*) OVER recent)::INT AS n_meetings,
    coalesce(sum(pts) OVER recent, 0)::BIGINT AS n_points,
    max(kickoff) OVER recent AS last_meeting
FROM (${clean_team_matches})
JOIN (${attach_match_ids}) USING (team_id, kickoff)
WHERE opponent_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY team_id, opponent_id ORDER BY kickoff ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
