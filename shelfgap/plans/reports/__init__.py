"""Reporting layer: dashboard tables, chart data, headline findings and the JSON report."""
