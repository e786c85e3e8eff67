"""Audits and monitoring."""
