"""Shared column expressions for rules that must be consistent across jobs."""
