"""Geospatial site jobs: coverage, the site mart and the expansion decision matrix."""
