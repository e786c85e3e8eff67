"""Extract diagnosis codes from clinical text with a language model and score them, on Spark."""

from chartloom.experiment import Experiment
from chartloom.session import build_session
from chartloom.sources.inputs import Inputs
from chartloom.sources.tables import Store

__all__ = ["Experiment", "Inputs", "Store", "build_session"]
