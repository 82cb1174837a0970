SELECT run_id, n_train, effective_batch,
       CASE WHEN effective_batch > 0 THEN n_train / effective_batch END AS steps_per_epoch,
       CASE WHEN max_steps > 0 THEN max_steps
            WHEN num_epochs > 0 THEN num_epochs * ceil(steps_per_epoch)::BIGINT END AS planned_steps,
       planned_steps * effective_batch AS examples_seen,
       examples_seen / nullif(n_train, 0) AS epochs
FROM sized_runs
