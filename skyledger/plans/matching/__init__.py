"""Jobs that cross-match sources against external catalogues by sky position."""
