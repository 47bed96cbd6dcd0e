"""Analyses wired to input tables, and the full-analysis job."""
