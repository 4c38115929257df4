-- The experiment runs with exported records, each beside its log's heaviest shuffle stage.
-- uses: heaviest_shuffle_stage
select *, min(run_id) filter (run_mode = 'baseline') over (partition by experiment_id) as baseline_run_id
from job_runs left join heaviest_shuffle_stage using (log_id)
where capture = 'records' and experiment_id is not null
