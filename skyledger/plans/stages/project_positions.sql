SELECT id, ra, dec FROM {{placed_sources}}
