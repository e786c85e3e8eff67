"""Score history across experiments. Rerunning an experiment replaces only that experiment's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.scoring import match_codes, score_records, summarize
from chartloom.sources.tables import Store

RECORD_HISTORY_TABLE = "record_history"
SUMMARY_HISTORY_TABLE = "summary_history"
RUN_LOG_TABLE = "run_log"
RUN_RECORDS_TABLE = "run_records"
RUN_SUMMARIES_TABLE = "run_summaries"


def record_scores(
    codes: DataFrame,
    truth: DataFrame,
    store: Store,
    run_number: int,
    rerun_ids: Sequence[str] = (),
) -> DataFrame:
    """Score `codes`, upsert the scores into the history tables by experiment, and return all stored summaries.

    Rows are tagged with the caller's `run_number`, so repeating a run is idempotent. Existing rows for experiments in
    `rerun_ids` are deleted even if those experiments no longer produce any codes.
    """
    records_table, summaries_table = (
        store.table(name, keys=["experiment_id"])
        for name in (RECORD_HISTORY_TABLE, SUMMARY_HISTORY_TABLE)
    )
    run_number_col = F.lit(run_number).cast("bigint")
    delete_keys = store.spark.range(1).select(
        F.explode(F.lit(list(rerun_ids)).cast("array<string>")).alias("experiment_id")
    )
    scores = score_records(match_codes(codes, truth))
    stored_scores = records_table.upsert(
        scores.withColumn("run_number", run_number_col), clearing=delete_keys
    )
    summaries_table.upsert(
        summarize(stored_scores).withColumn("run_number", run_number_col),
        clearing=delete_keys,
    )
    return summaries_table.read()


def replace_experiment_rows(
    df: DataFrame, store: Store, table_name: str, experiment_id: str
) -> DataFrame:
    """Replace an experiment's rows with `df`, even if it is empty, and return the written rows."""
    delete_keys = store.spark.range(1, numPartitions=1).select(
        F.lit(experiment_id).alias("experiment_id")
    )
    return store.table(table_name, keys=["experiment_id"]).upsert(
        df, clearing=delete_keys
    )
