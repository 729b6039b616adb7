"""Graph analysis of training partners."""
