-- Nulls per column of the processed table in season 2021.
WITH known AS (
    SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM (${build_match_features}) WHERE season = 2021
)
SELECT
    column_name, n_rows,
    n_rows - n_known AS n_missing,
    round_even(10000 * n_missing / nullif(n_rows, 0), 0) / 100 AS missing_pct,
    (row_number() OVER (ORDER BY n_known, column_name))::INT AS place
FROM (UNPIVOT known ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_known)
