-- Once all rows have arrived, the links are those of the batch job.
SELECT team_id, kickoff, pts, match_id
FROM (${clean_team_matches})
JOIN (${attach_match_ids}) USING (team_id, kickoff)
