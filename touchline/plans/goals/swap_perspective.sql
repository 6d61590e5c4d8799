-- Each row's figures about its opponent, under the team's own names.
SELECT
    team_id, kickoff,
    CASE h_a WHEN 'h' THEN 'a' WHEN 'a' THEN 'h' ELSE h_a END AS h_a,
    deep_allowed AS deep,
    ppda_allowed_att AS ppda_att,
    ppda_allowed_def AS ppda_def,
    npxga AS npxg,
    missed AS scored
FROM (${clean_team_matches})
