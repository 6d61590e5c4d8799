-- Every anchor's five best rows of its label, each with the ten best others in its window.
WITH
usable AS (SELECT * FROM (${quantised_embeddings}) WHERE label IS NOT NULL),
scored AS (
    SELECT
        anchor.vec_id AS anchor_id,
        other.vec_id,
        anchor.label = other.label AS is_alike,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)])::BIGINT
            AS score
    FROM usable AS anchor
    JOIN usable AS other ON other.vec_id != anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
        AS rank,
    vec_id AS negative_id,
    positive_score,
    score AS negative_score
FROM positives
JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
