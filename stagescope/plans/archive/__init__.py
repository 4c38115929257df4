"""Jobs that process an archive of event log files."""
