"""Load the raw attendance log into the fact tables."""
