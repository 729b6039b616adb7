"""Patterns in the moves and positions practiced."""
