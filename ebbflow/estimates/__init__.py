"""Approximate aggregations using sketches: fixed-size summaries that support map-side merging."""
