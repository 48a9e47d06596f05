"""Data-quality audits: which rows the pipeline drops, duplicates or cannot label, and why."""
