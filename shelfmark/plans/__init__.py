"""Jobs that build, refresh and serve the database."""
