"""Data quality checks. Each can list its violating rows; errors block publishing and warnings are only reported."""
