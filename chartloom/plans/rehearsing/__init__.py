"""Simulations of stateful runs."""
