"""Configuration for an extraction run."""

from dataclasses import dataclass

SYSTEM_MESSAGE = (
    "You read patient charts and assign ICD-10 codes, both those the chart states and those its entries imply.\n"
    "Answer with a single JSON object with the keys patient_id, batch_group_range, icd10_codes and "
    "batch_group_summary.\n"
    "icd10_codes is a list of objects with code, justification (three sentences at most) and evidence, "
    "itself a list of objects with evidence_id, source_type and date.\n"
    "batch_group_summary has five to eight lines."
)
PROMPT_INTRO = "Assign codes to the chart entries below."
PROMPT_CLOSING = "Back every code with entries from this chart, and write nothing outside the JSON object."


@dataclass(frozen=True)
class Experiment:
    """Model, prompt and batching settings for an extraction run.

    `batch_group_size` is the maximum number of batches per call; None or a value below 1 sends the whole chart.
    All values are passed to Spark as literals, so quotes and braces need no escaping.
    """

    experiment_id: str
    experiment_name: str
    model_name: str
    batch_group_size: int | None = None
    system_message: str = SYSTEM_MESSAGE
    prompt_intro: str = PROMPT_INTRO
    prompt_closing: str = PROMPT_CLOSING
    max_tokens: int = 8000
    temperature: float = 0.0
