"""Build and publish the report, which has one row per source."""
