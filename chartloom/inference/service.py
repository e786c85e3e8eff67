"""Resolve the model service from the Spark session configuration."""

import logging
from dataclasses import replace

from pyspark.sql import SparkSession

from chartloom.experiment import Experiment
from chartloom.inference.backends import ClientBackend
from chartloom.inference.clients import ChatClient, ModelClient
from chartloom.inference.offline import OFFLINE_MODEL

URL_SETTING = "spark.chartloom.model.url"
KEY_VARIABLE_SETTING = "spark.chartloom.model.keyVariable"

logger = logging.getLogger(__name__)


def get_configured_client(spark: SparkSession) -> ChatClient | None:
    """Return a client for the session's configured endpoint, or None if it is not set."""
    url = spark.conf.get(URL_SETTING, None)
    return ChatClient(url, spark.conf.get(KEY_VARIABLE_SETTING, None)) if url else None


def resolve_service_backend(
    spark: SparkSession,
    experiment: Experiment,
    fallback_client: ModelClient,
    concurrency: int,
) -> tuple[Experiment, ClientBackend]:
    """Return the experiment and a backend for the configured service, or for `fallback_client` if there is none.

    On fallback, the model name is set to OFFLINE_MODEL so that its rows can't be mistaken for real model output.
    """
    client = get_configured_client(spark)
    if client is None:
        logger.warning(
            "%s is not set, so %s answers instead of a model.",
            URL_SETTING,
            OFFLINE_MODEL,
        )
        experiment = replace(experiment, model_name=OFFLINE_MODEL)
        client = fallback_client
    return experiment, ClientBackend(client, concurrency)
