"""Structured Streaming jobs that keep per-project results current as telemetry arrives.

Per-project results (alerts, card contributions) depend on statistics over the
whole project, and ordered windows are not allowed on a stream, so each
micro-batch is handled with ``foreachBatch``: it becomes a load of the
incremental refresh, which recomputes the projects that it touches from all of
their stored rows with the batch operators and replaces their results. The stream's
checkpoint records progress; a re-run batch rewrites the same load and the same
projects, so a restart gives the same final table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costpulse.operators import alerts as alert_ops
from costpulse.operators import reporting
from costpulse.plans.incremental import DEFAULT_BUCKETS, Load, read_projects
from costpulse.plans.pipeline import clean_master, daily_fact
from costpulse.sources import schemas


class ProjectResultStream:
    """Keeps a table keyed by ``project_id`` current from a telemetry stream.

    ``derive`` turns the daily fact of some projects into their rows of the
    result table. Rows without a project are stored but have no results.
    """

    def __init__(self, state_dir: str, derive: Callable[[DataFrame], DataFrame], schema, buckets: int = DEFAULT_BUCKETS):
        self.state_dir = state_dir
        self.derive = derive
        self.schema = schema
        self.buckets = buckets

    @property
    def result_dir(self) -> str:
        return os.path.join(self.state_dir, "result")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        load = Load(self.state_dir, batch, batch_id, self.buckets)
        if load.hit:
            fact = daily_fact(clean_master(load.raw_rows(), keep_sequence=True))
            load.store()
            load.replace_projects(self.derive(fact), self.result_dir, self.schema)

    def start(self, stream: DataFrame, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint_location
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The result over all rows processed so far (empty before the first batch)."""
        return read_projects(spark, self.result_dir, self.schema)


def breach_alert_stream(state_dir: str) -> ProjectResultStream:
    """First-breach alerts per project and severity, kept current from a stream."""
    return ProjectResultStream(state_dir, alert_ops.alert_log, schemas.ALERT_LOG)


CARD_STATE = schemas._schema(
    "project_id string, critical_alerts bigint, warnings bigint, actual_micro decimal(38,0), "
    "planned_micro decimal(38,0), health_score double"
)


def project_card_contributions(fact: DataFrame) -> DataFrame:
    """Each project's share of the headline cards: alert counts, exact spend, latest health."""
    return reporting.project_measures(fact).select(*CARD_STATE.fieldNames())


def kpi_card_stream(state_dir: str) -> ProjectResultStream:
    """Per-project card contributions, kept current from a stream."""
    return ProjectResultStream(state_dir, project_card_contributions, CARD_STATE)


def cards_from_contributions(state: DataFrame) -> DataFrame:
    """The four headline cards from the per-project contributions."""
    return reporting.cards_from_measures(state)


def telemetry_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw telemetry Parquet files from ``landing_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schemas.RAW_TELEMETRY)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
