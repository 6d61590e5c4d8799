-- Team rows with a match id and with an opponent.
SELECT
    league, season,
    count(*) AS team_rows,
    count(match_id) AS linked_rows,
    count(opponent_id) AS paired_rows,
    avg((opponent_id IS NULL)::INT) AS lost_share
FROM (${clean_team_matches})
JOIN (${attach_match_ids}) USING (team_id, kickoff)
GROUP BY ALL
