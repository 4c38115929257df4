"""Jobs that analyse the runs of tuning experiments."""
