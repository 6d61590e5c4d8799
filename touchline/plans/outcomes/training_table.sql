-- Form, side and label of the processed rows that have an opponent and points.
SELECT
    team_id, kickoff,
    COLUMNS('^avgn_'),
    if(h_a = 'a', 1, 0) AS h_a_a,
    if(h_a = 'h', 1, 0) AS h_a_h,
    least(pts, 2) AS label
FROM (${build_match_features})
WHERE avgn_points_adv IS NOT NULL AND pts >= 0
