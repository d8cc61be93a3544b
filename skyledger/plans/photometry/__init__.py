"""Photometric source selection, summary statistics and modelling."""
