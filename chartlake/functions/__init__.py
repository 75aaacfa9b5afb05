"""Column expressions over JSON text, variants, dates and compressed bytes."""
