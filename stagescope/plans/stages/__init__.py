"""Jobs that analyse exported task and stage records."""
