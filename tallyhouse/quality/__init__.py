"""Data quality checks that run after every load, and diagnostics for investigating violations."""
