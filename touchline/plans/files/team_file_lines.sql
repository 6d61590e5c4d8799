-- Each team file's identity, header names and non-blank data lines.
SELECT
    file_path,
    split_part(file_path, '/', 1) AS league,
    regexp_extract(file_path, '/(\d+)', 1)::BIGINT AS team_id,
    left(regexp_extract(file_path, '/\d+-(.*)', 1), -4) AS team,
    string_split(replace(lower(all_lines[1]), '.', '_'), ',')[2:] AS names,
    [line FOR line IN all_lines[2:] IF trim(line) != ''] AS lines
FROM (SELECT *, string_split_regex(body, '\r?\n') AS all_lines FROM team_files)
WHERE regexp_full_match(file_path, '[^/]+/\d+-[^/]+\.csv')
