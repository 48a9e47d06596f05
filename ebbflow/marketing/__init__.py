"""Performance analytics for marketing channels and CRM journeys."""
