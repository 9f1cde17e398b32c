"""Predictive models trained on warehouse data. Output is deterministic for a given input."""
