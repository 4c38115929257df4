-- uses: diagnose_stages
select * exclude (finding_rank) from diagnose_stages
