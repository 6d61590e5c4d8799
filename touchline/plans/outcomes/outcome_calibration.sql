-- Stated probabilities against observed shares, in ten bins.
SELECT
    model, outcome,
    greatest(ceil(p * 10), 1)::INT AS bin,
    count(*) AS n_rows,
    avg(p) AS mean_probability,
    avg((label = outcome)::INT) AS observed_share
FROM (
    SELECT model, label, unnest([0, 1, 2]) AS outcome, unnest([p_loss, p_draw, p_win]) AS p
    FROM (${score_outcome_models})
    WHERE label IS NOT NULL
)
GROUP BY ALL
