"""Jobs that profile, run and compare skewed fact-to-dimension joins."""
