"""Lightweight models trained on labels and responses, used as baselines and review aids."""
