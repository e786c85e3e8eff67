"""Pluggable backends for model inference."""

from chartloom.inference.backends import (
    Backend,
    ClientBackend,
    ReplayBackend,
    RuleBackend,
)

__all__ = ["Backend", "ClientBackend", "ReplayBackend", "RuleBackend"]
