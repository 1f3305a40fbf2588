"""Statistical models fitted on the six employee measures."""
