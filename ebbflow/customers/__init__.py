"""Customer analytics: profiles for CRM tools, retention over time, and households."""
