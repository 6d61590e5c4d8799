-- Recent points and squad leaders of both teams of each match.
WITH figures AS (
    SELECT match_id, team_id, n_points, top_goals, top_assists
    FROM (${attach_match_ids})
    JOIN (${recent_points}) USING (team_id, kickoff)
    JOIN (${squad_leaders}) USING (match_id, team_id)
)
SELECT
    m.match_id, league, season, kickoff, home_team_id, away_team_id,
    h.n_points AS n_points_h, h.top_goals AS top_goals_h, h.top_assists AS top_assists_h,
    a.n_points AS n_points_a, a.top_goals AS top_goals_a, a.top_assists AS top_assists_a
FROM (${home_away_match_table}) AS m
JOIN figures AS h ON h.match_id = m.match_id AND h.team_id = home_team_id
JOIN figures AS a ON a.match_id = m.match_id AND a.team_id = away_team_id
