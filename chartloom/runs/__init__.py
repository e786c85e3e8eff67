"""Stateful runs that call a backend, write tables and are safe to rerun."""
