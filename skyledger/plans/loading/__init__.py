"""Jobs that load deliveries into the stored tables and keep the tables up to date."""
