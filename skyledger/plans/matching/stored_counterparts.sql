-- Each source's nearest entry within an arcsecond, per catalogue, with its cleaned measurements.
SELECT * EXCLUDE (match_rank) FROM {{cone_pairs}} JOIN {{cleaned_entries}} USING (cat_id) WHERE match_rank = 1
