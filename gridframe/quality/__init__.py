"""Data quality checks. Each returns a DataFrame of findings, which is empty when the check passes."""
