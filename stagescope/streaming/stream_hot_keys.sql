-- uses: fact_key_shares
select join_key, fact_rows, fact_rows / keyed_rows as fact_share from fact_key_shares where is_hot
