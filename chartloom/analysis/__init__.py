"""Audits, error analysis and monitoring built on the extracted codes."""
