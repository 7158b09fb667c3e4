"""Column expressions shared by the operators: JSON, CSV dialect, typing and time."""
