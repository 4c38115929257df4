from cluster_log_lines
