-- The cells of every data line as a map 'field', named by the header of its file.
WITH split_lines AS (
    SELECT
        * EXCLUDE (lines, line),
        [
            nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (${team_file_lines})
    )
)
SELECT
    * EXCLUDE (names, cells),
    try_cast(cells[1] AS BIGINT) AS line_index,
    map(names, list_resize(cells[2:], len(names))) AS field
FROM split_lines
