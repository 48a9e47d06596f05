"""DataFrame transformations for the main pipeline: sales, attribution, enrichment, classification, marts."""
