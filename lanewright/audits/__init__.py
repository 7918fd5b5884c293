"""Audit reports for manually reviewing data quality and the effects of cleaning."""
