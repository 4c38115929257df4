-- uses: announced_attempts
select * exclude (failure_reason, usable) from announced_attempts
