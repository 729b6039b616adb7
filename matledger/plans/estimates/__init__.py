"""Approximate queries for cases where exact results would be too expensive."""
