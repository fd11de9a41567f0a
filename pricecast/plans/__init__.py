"""End-to-end jobs composed of the operators, tuning and run records."""
