"""Code extraction."""
