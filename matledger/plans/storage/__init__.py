"""Create, populate, truncate and publish tables."""
