"""Athlete training patterns over time."""
