"""Column expressions for parsing raw fields and classifying invoice lines by business rules."""
