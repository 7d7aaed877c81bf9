"""The two scheduled pipelines: the hourly build of tested marts from saved responses, and the nightly archive."""
