"""Data quality checks and profiles that show what the models drop, duplicate or have to infer."""
