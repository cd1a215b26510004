"""Diagnostic, quality and usage reports on linkage results. Inputs are prepared entries and visits, or their matches."""
