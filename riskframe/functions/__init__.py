"""Column expressions: derived risk features, intake-form rules and missing-value tests."""
