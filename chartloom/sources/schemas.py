"""Schemas of the input tables."""

SOURCE_COLUMNS = {
    "batched_events": {
        "member_id": "string",
        "batch_number": "bigint",
        "batched_events": "string",
        "min_event_date": "date",
        "max_event_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    "ground_truth": {
        "member_id": "string",
        "expected_icd10_codes": "string",
        "notes": "string",
    },
    "llm_responses": {
        "response_id": "bigint",
        "experiment_id": "string",
        "patient_id": "string",
        "batch_group_range": "string",
        "called_at": "timestamp_ntz",
        "latency_ms": "bigint",
        "raw_response": "string",
        "error_message": "string",
    },
    "coder_uploads": {
        "line_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "line_number": "bigint",
        "line_text": "string",
    },
    "experiments": {
        "experiment_id": "string",
        "experiment_name": "string",
        "model_name": "string",
        "batch_group_size": "bigint",
        "system_message": "string",
        "prompt_intro": "string",
        "prompt_closing": "string",
        "max_tokens": "bigint",
        "temperature": "double",
        "started_at": "timestamp_ntz",
    },
    "code_catalog": {
        "icd10_code": "string",
        "parent_code": "string",
        "description": "string",
        "billable": "boolean",
        "retired_on": "date",
    },
}


def source_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SOURCE_COLUMNS[name].items()
    )
