"""Predictions, recommendations and other machine learning queries."""
