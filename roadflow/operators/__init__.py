"""Enrichment joins, reports, data quality and time-series operators."""
