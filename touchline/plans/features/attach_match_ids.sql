-- The largest roster match of the team's day, and the only other row that shares it.
WITH linked AS (
    SELECT team_id, kickoff, max(match_id) AS match_id, count(match_id) AS candidates
    FROM (${clean_team_matches})
    LEFT JOIN (${match_participants}) USING (team_id, match_date)
    GROUP BY team_id, kickoff
)
SELECT own.*, other.team_id AS opponent_id
FROM linked AS own
LEFT JOIN (SELECT * FROM linked QUALIFY count(*) OVER (PARTITION BY match_id) = 2) AS other
    ON other.match_id = own.match_id AND other.team_id != own.team_id
