-- Logged batches summed per run and epoch.
SELECT
    run_id, epoch,
    coalesce(sum(n_rows) FILTER (phase = 'train'), 0)::BIGINT AS train_rows,
    coalesce(sum(n_rows) FILTER (phase = 'test'), 0)::BIGINT AS test_rows,
    sum(mean_loss * n_rows) FILTER (has_loss) / nullif(sum(n_rows) FILTER (has_loss), 0)
        AS train_loss,
    sum(hits) FILTER (phase = 'train') / nullif(train_rows, 0) AS train_acc,
    sum(hits) FILTER (phase = 'test') / nullif(test_rows, 0) AS test_acc
FROM (SELECT DISTINCT *, phase = 'train' AND isfinite(mean_loss) AS has_loss FROM batch_log)
GROUP BY run_id, epoch
