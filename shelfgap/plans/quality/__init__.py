"""Acceptance checks and audits. Findings are returned as rows and never fail a job."""
