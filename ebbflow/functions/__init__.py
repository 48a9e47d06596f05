"""Business rules as column expressions, and small numeric helpers."""
