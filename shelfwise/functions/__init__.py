"""Column expressions for cleaning raw retail text."""
