"""Run preparation."""
