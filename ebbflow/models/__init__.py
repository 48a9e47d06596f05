"""Predictive models of customer behaviour, trained on purchase history."""
