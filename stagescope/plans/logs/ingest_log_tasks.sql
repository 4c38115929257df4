-- uses: kept_task_attempts
select * exclude (line_number, usable) from kept_task_attempts where usable
