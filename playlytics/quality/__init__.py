"""Data quality reports on silently tolerated issues: lost, late, malformed and duplicate events."""
