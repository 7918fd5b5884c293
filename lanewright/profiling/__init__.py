"""Profiling of the raw table before cleaning. All profiles include duplicate rows."""
