"""Jobs over event-log lines as a log shipper delivers them."""
