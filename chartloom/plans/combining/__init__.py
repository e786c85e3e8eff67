"""Comparing and combining experiments."""
