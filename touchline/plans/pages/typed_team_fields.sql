-- The rows of a table 'texts' with its map 'field' spread over the columns of a team row.
SELECT
    * EXCLUDE (field, numbers, number, whole),
    try_strptime(field['date'], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS kickoff,
    field['h_a'] AS h_a,
    field['result'] AS result,
    number['xg'] AS xg,
    number['xga'] AS xga,
    number['npxg'] AS npxg,
    number['npxga'] AS npxga,
    number['deep'] AS deep,
    number['deep_allowed'] AS deep_allowed,
    number['xpts'] AS xpts,
    number['npxgd'] AS npxgd,
    number['ppda_att'] AS ppda_att,
    number['ppda_def'] AS ppda_def,
    number['ppda_allowed_att'] AS ppda_allowed_att,
    number['ppda_allowed_def'] AS ppda_allowed_def,
    try_cast(whole['scored'] AS INT) AS scored,
    try_cast(whole['missed'] AS INT) AS missed,
    try_cast(whole['wins'] AS INT) AS wins,
    try_cast(whole['draws'] AS INT) AS draws,
    try_cast(whole['loses'] AS INT) AS loses,
    try_cast(whole['pts'] AS INT) AS pts
FROM (${typed_fields})
