"""DataFrame operators: reshaping, merging releases, checks and analyses."""
