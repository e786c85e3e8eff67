"""Read input tables from a catalog, or from `<name>.parquet` files or directories in a data directory."""

from dataclasses import fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.experiment import Experiment
from chartloom.sources.calls import get_response_column
from chartloom.sources.schemas import SOURCE_COLUMNS, source_schema
from chartloom.sources.staging import stage_batches, stage_truth
from chartloom.sources.tables import Store
from chartloom.toolkit.files import Location
from chartloom.toolkit.skew import collect_bounded, repartition_small_scan

CATALOG_PREFIX = "catalog:"
STORE_SEPARATOR = "+store:"
MAX_FILES_PER_TRIGGER = 10_000

# Maps each input that jobs write an updated version of to its table name in the store.
STORED_TABLE_NAMES = {
    "llm_responses": "llm_responses",
    "ground_truth": "merged_ground_truth",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing declared columns, which Spark would otherwise fill with nulls."""


def _require_columns(df: DataFrame, name: str) -> None:
    actual_columns = {column.lower() for column in df.columns}
    missing = [
        column for column in SOURCE_COLUMNS[name] if column not in actual_columns
    ]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}.")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the columns declared for input table `name` and cast them to their declared types."""
    _require_columns(df, name)
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SOURCE_COLUMNS[name].items()
        )
    )


def _read_stored_inputs(store: Store) -> dict[str, DataFrame]:
    inputs = {
        name: store.table(table).read()
        for name, table in STORED_TABLE_NAMES.items()
        if store.table(table).exists()
    }
    if not inputs:
        raise FileNotFoundError(
            f"{store.path} holds neither recorded calls nor merged labels."
        )
    if (calls := inputs.get("llm_responses")) is not None:
        inputs["llm_responses"] = calls.withColumn(
            "raw_response", get_response_column(calls)
        )
    return {name: conform_to_schema(df, name) for name, df in inputs.items()}


class Inputs:
    """Lazily reads each input table with its declared schema.

    `data_dir` is a directory, or a Spark catalog database given as "catalog:<database>". With a "+store:<folder>"
    suffix, the call log and merged labels in that store override the corresponding source tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        files_per_delivery: int = MAX_FILES_PER_TRIGGER,
    ):
        self.spark = spark
        source, _, store_path = str(data_dir).partition(STORE_SEPARATOR)
        self.data_dir = source.rstrip("/")
        self.stored = (
            _read_stored_inputs(Store(spark, store_path)) if store_path else {}
        )
        self.files_per_delivery = files_per_delivery

    def read(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if table := self._catalog_table(name):
            return conform_to_schema(self.spark.read.table(table), name)
        return self.spark.read.schema(source_schema(name)).parquet(
            self._checked_path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame over its existing and newly added files."""
        if name in self.stored:
            raise ValueError(f"The stored {name} can't be read as a stream.")
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_delivery
        )
        if table := self._catalog_table(name):
            return conform_to_schema(reader.table(table), name)
        path = self._checked_path(name)
        if Location(self.spark, path).is_file():
            # The file stream source accepts only directories and globs, so match a single file with a glob.
            path = f"{self.data_dir}/{{{name}}}.parquet"
        return reader.schema(source_schema(name)).parquet(path)

    def batch_stream(self) -> DataFrame:
        return stage_batches(self.stream("batched_events"))

    def call_stream(self) -> DataFrame:
        return self.stream("llm_responses")

    def experiment(
        self, experiment_id: str, name: str | None = None, model_name: str | None = None
    ) -> Experiment:
        """Load an experiment's configuration by ID, optionally overriding its name or model.

        If `model_name` is given, an unknown ID returns a new experiment with the default prompts.
        """
        matches = self.experiments.filter(F.col("experiment_id") == experiment_id)
        row = matches.select(*(field.name for field in fields(Experiment))).first()
        if row is None and model_name is None:
            raise LookupError(
                f"There is no experiment {experiment_id!r} in {self.data_dir}."
            )
        base_config = (
            Experiment(**row.asDict())
            if row
            else Experiment(experiment_id, experiment_id, model_name)
        )
        overrides = {"experiment_name": name, "model_name": model_name}
        return replace(
            base_config,
            **{field: value for field, value in overrides.items() if value is not None},
        )

    def all_experiments(self) -> list[Experiment]:
        """Return all experiments, ordered by first scheduled run and then by ID."""
        ordered = self.experiments.orderBy("started_at", "experiment_id")
        rows = collect_bounded(
            ordered.select(*(field.name for field in fields(Experiment))), "experiments"
        )
        return [Experiment(**row.asDict()) for row in rows]

    @cached_property
    def batches(self) -> DataFrame:
        """The staged batches of clinical text."""
        return stage_batches(self.read("batched_events"))

    @cached_property
    def batches_to_search(self) -> DataFrame:
        """`batches`, repartitioned as needed for jobs that run regexes over every text."""
        return repartition_small_scan(self.batches)

    @cached_property
    def truth(self) -> DataFrame:
        """The staged ground truth codes."""
        return stage_truth(self.read("ground_truth"))

    @cached_property
    def calls(self) -> DataFrame:
        """The log of model calls."""
        return self.read("llm_responses")

    @cached_property
    def calls_to_parse(self) -> DataFrame:
        """`calls`, repartitioned as needed for jobs that parse every response."""
        return repartition_small_scan(self.calls)

    @cached_property
    def uploads(self) -> DataFrame:
        return self.read("coder_uploads")

    @cached_property
    def experiments(self) -> DataFrame:
        return self.read("experiments")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("code_catalog")

    def _catalog_table(self, name: str) -> str | None:
        in_catalog = self.data_dir.startswith(CATALOG_PREFIX)
        return (
            f"{self.data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
            if in_catalog
            else None
        )

    def _checked_path(self, name: str) -> str:
        path = f"{self.data_dir}/{name}.parquet"
        _require_columns(self.spark.read.parquet(path), name)
        return path
