"""Default experiment settings for jobs."""

BASELINE_EXPERIMENT = "default"
GROUPED_EXPERIMENT = "exp_001"
GROUP_SIZE = 8
