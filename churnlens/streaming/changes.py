"""Change-feed streams: the current subscriber state and monthly churn events.

Current state.  A streaming aggregation keeps, per subscriber, the
latest-effective change of every attribute (``max_by`` over (changed_at,
change_id)) in the checkpointed state store.  In update mode each micro-batch
emits only the subscribers it touched, with their full winner set, and upserts
them into the state table.  Because a winner only ever moves to a later-effective
change, a late change cannot overwrite a newer one and a re-sent copy changes
nothing.  The current subscriber state is the cleaned base with that table applied.

Monthly churn events.  Copies of a change share its id, so one stateful query
drops repeated change ids before counting events per month, and another drops
repeated (month, subscriber) pairs before counting subscribers; both hold their
seen keys in the state store across batches, so a copy arriving batches later
still counts once.  The state holds one key per churn event, not per change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnlens.functions.time import utc_month
from churnlens.plans.current_state import (
    apply_winners,
    base_rows,
    churn_events,
    for_sorting,
    winning_changes,
)
from churnlens.sources.schemas import CHANGES_SCHEMA
from churnlens.streaming.cleaning import StreamPaths
from churnlens.streaming.snapshots import latest_snapshot, read_upserted, upsert_epoch, write_epoch
from churnlens.streaming.sources import changes_stream


def _start(df: DataFrame, mode: str, paths: StreamPaths, name: str, available_now: bool,
           write=write_epoch) -> StreamingQuery:
    def publish(batch: DataFrame, epoch_id: int) -> None:
        write(batch, epoch_id, paths.output)

    writer = (df.writeStream.outputMode(mode).foreachBatch(publish)
              .option("checkpointLocation", paths.checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_winner_stream(spark: SparkSession, source: str, paths: StreamPaths,
                        pattern: str | None = None, max_files: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Start keeping each subscriber's winning changes as changes arrive."""
    winners = winning_changes(changes_stream(spark, source, pattern, max_files))
    return _start(winners, "update", paths, "subscriber_winners_stream", available_now,
                  partial(upsert_epoch, key="subscriber_id"))


def current_state(spark: SparkSession, clean: DataFrame, paths: StreamPaths) -> DataFrame:
    """The current subscriber state from the cleaned rows and the state table."""
    schema = winning_changes(spark.createDataFrame([], CHANGES_SCHEMA)).schema
    winners = read_upserted(spark, paths.output, schema, "subscriber_id")
    return apply_winners(base_rows(for_sorting(clean)), winners)


def start_monthly_event_streams(spark: SparkSession, source: str, events: StreamPaths,
                                subscribers: StreamPaths, pattern: str | None = None,
                                max_files: int | None = None, available_now: bool = False,
                                ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start counting churn events and churning subscribers per month."""
    rows = churn_events(changes_stream(spark, source, pattern, max_files)).select(
        "change_id", "subscriber_id", utc_month("changed_at").alias("month"))
    per_event = (rows.dropDuplicates(["change_id"]).groupBy("month")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("churn_events")))
    per_subscriber = (rows.dropDuplicates(["month", "subscriber_id"]).groupBy("month")
                      .agg(F.count(F.lit(1)).cast("bigint").alias("subscribers")))
    return (_start(per_event, "complete", events, "churn_events_stream", available_now),
            _start(per_subscriber, "complete", subscribers, "churn_subscribers_stream",
                   available_now))


def monthly_events(spark: SparkSession, events: StreamPaths, subscribers: StreamPaths,
                   ) -> DataFrame:
    """Churn events and churning subscribers per month as of the last batches."""
    e = latest_snapshot(spark, events.output, StructType.fromDDL("month date, churn_events long"))
    s = latest_snapshot(spark, subscribers.output, StructType.fromDDL("month date, subscribers long"))
    return (e.join(s, "month", "full")
            .select("month", F.coalesce("churn_events", F.lit(0)).cast("bigint").alias("churn_events"),
                    F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"))
            .orderBy("month"))
