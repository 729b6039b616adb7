"""Models and marts built from the fact tables."""
