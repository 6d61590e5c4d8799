-- Codes of 16 parts under codebooks of 64 entries, after two rounds.
WITH
usable AS (SELECT * FROM (${quantised_embeddings})),
cells AS (
    SELECT vec_id, place // (len(vector) // 16) AS part, place, vector[place + 1] AS x
    FROM (SELECT *, unnest(range(len(vector))) AS place FROM usable)
),
first_ids AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM usable QUALIFY entry < 64
),
unmoved AS (SELECT part, entry, place, x FROM cells JOIN first_ids USING (vec_id)),
moved_once AS (WITH codebooks AS (FROM unmoved) FROM (${moved_entries})),
moved_twice AS (WITH codebooks AS (FROM moved_once) FROM (${moved_entries})),
codes AS (
    WITH codebooks AS (FROM moved_twice)
    SELECT
        vec_id,
        string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM (${nearest_entries})
    GROUP BY vec_id
)
SELECT
    codes.*,
    (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(x, ',' ORDER BY part, entry, place)) FROM moved_twice)
        AS codebooks_sha256
FROM codes
JOIN usable USING (vec_id)
