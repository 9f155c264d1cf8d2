"""Take-up analysis for a pilot limited to selected subscribers and sites."""
