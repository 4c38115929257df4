select fact_id, join_key, fact_value, dim_value from join_facts join join_dims using (join_key)
