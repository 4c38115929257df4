-- Each run with a saved result, and the first such baseline run of its experiment.
select run_id, experiment_id,
    min(run_id) filter (run_mode = 'baseline') over (partition by experiment_id) as baseline_run_id,
    run_mode
from job_runs
where result_saved and experiment_id is not null
qualify run_id <> baseline_run_id
