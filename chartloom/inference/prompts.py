"""Build model requests from batch groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.experiment import Experiment

# Placeholders: intro, patient ID, range, first date, last date, chart text and closing. Null dates render as NO_DATE.
USER_MESSAGE_TEMPLATE = "%s\n\nPATIENT ID: %s\nBATCH GROUP RANGE: %s\nDATE RANGE: %s to %s\n\nDATA:\n%s\n\n%s"
NO_DATE = "N/A"

# A group with a null patient ID or range has no prompt.
SENDABLE_CONDITION = "patient_id IS NOT NULL AND batch_group_range IS NOT NULL"


def fill_template(template: str, *values: Column | str) -> Column:
    """Substitute `values` for the template's %s placeholders; null if any value is null."""
    first, *rest = template.split("%s")
    parts = [
        part
        for value, text in zip(values, rest, strict=True)
        for part in (value, F.lit(text))
    ]
    return F.concat(F.lit(first), *parts)


def with_request_columns(
    df: DataFrame, experiment: Experiment, user_message: Column
) -> DataFrame:
    """Add the columns a backend requires: experiment_id, the system and user messages, model_name and call options."""

    def build_message(role: str, content: Column) -> Column:
        return F.named_struct(F.lit("role"), F.lit(role), F.lit("content"), content)

    return df.withColumns(
        {
            "experiment_id": F.lit(experiment.experiment_id),
            "messages": F.array(
                build_message("system", F.lit(experiment.system_message)),
                build_message("user", user_message),
            ),
            "model_name": F.lit(experiment.model_name),
            "max_tokens": F.lit(experiment.max_tokens).cast("bigint"),
            "temperature": F.lit(float(experiment.temperature)),
        }
    )


def build_coding_requests(groups: DataFrame, experiment: Experiment) -> DataFrame:
    """Build one request per group from the experiment's prompt. The user message is null unless SENDABLE_CONDITION holds."""
    dates = (
        F.coalesce(F.col(name).cast("string"), F.lit(NO_DATE))
        for name in ("min_date", "max_date")
    )
    intro = F.lit(experiment.prompt_intro)
    closing = F.lit(experiment.prompt_closing)
    user_message = fill_template(
        USER_MESSAGE_TEMPLATE,
        intro,
        "patient_id",
        "batch_group_range",
        *dates,
        "clinical_text",
        closing
    )
    return with_request_columns(groups, experiment, user_message)
