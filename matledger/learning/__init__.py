"""Machine learning models built from the athletes' training logs."""
