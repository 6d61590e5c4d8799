-- Team rows set against all roster rows of their match.
SELECT
    side.team_id, side.kickoff, side.match_id, side.scored,
    coalesce(sum(CASE
        WHEN player.team_id = side.team_id THEN player.goals
        WHEN player.team_id != side.team_id THEN player.own_goals
    END), 0)::BIGINT AS player_goals,
    max(CASE side.h_a WHEN 'h' THEN home_score WHEN 'a' THEN away_score END) AS header_goals
FROM (
    SELECT * FROM (${clean_team_matches}) JOIN (${attach_match_ids}) USING (team_id, kickoff)
) AS side
JOIN (SELECT DISTINCT * FROM rosters) AS player ON player.match_id = side.match_id
GROUP BY side.team_id, side.kickoff, side.match_id, side.scored
HAVING side.scored != player_goals OR side.scored != header_goals
