"""Flat CSV order files: ingesting the sister shop's feed, exporting order lines, and generating sample data."""
