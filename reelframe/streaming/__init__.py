"""Continuous cleaning of catalog lines as they arrive."""
