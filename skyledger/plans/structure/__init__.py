"""Spatial distribution of sources on the sky: density, neighbours, groups and clusters."""
