-- Predictions counted by real outcome.
SELECT
    model, label, predicted,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY model, label) AS label_share
FROM (${outcome_logits})
WHERE label IS NOT NULL
GROUP BY model, label, predicted
