"""Network location data: cell-to-site mappings and subscriber presence by cell."""
