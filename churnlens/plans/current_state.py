"""Current subscriber state from the cleaned extract and the change feed.

The base is each subscriber's latest cleaned row.  For every subscriber and
attribute the change that took effect last wins (ties: the larger change_id),
whatever order the changes arrived in, and it applies only when it took
effect after the base row was extracted.

Picking a winner is a ``max_by`` over (changed_at, change_id), which is
idempotent and order-free: re-sent copies, replays and late arrivals cannot
change the result, so the merge needs no de-duplication pass, and running it
again over the same changes gives the same table.  A change later than the
winner always wins, and if the winner took effect before the base row, so did
every other change of that attribute; the staleness check can therefore be
made once, on the winner.

Both the base (grouped by subscriber) and the winners (grouped by subscriber)
come out hash-partitioned on subscriber_id, so their join needs no further
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import MONEY
from churnlens.functions.text import PLAIN_NUMERAL, clean_text, fold_yes_no, trimmed
from churnlens.functions.time import utc_month
from churnlens.plans.breakdowns import latest_rows
from churnlens.plans.cleaning import reject_reason

# Subscriber attributes the change feed may update; any other field is ignored.
CHANGE_FIELDS = ("churn", "contract", "monthly_charges", "internet_service", "payment_method",
                 "online_security", "streaming_tv", "streaming_movies")


def cleaned_change_value(field: str, value: Column | None = None) -> Column:
    """A change's new_value cleaned the way cleaning treats that column."""
    value = F.col("new_value") if value is None else value
    text = clean_text(value)
    if field == "churn":
        return fold_yes_no(text)
    if field == "monthly_charges":
        return text.try_cast(MONEY)
    return text


def usable_changes(changes: DataFrame) -> DataFrame:
    """Changes to known attributes; monthly charges that are not numerals are dropped."""
    text = clean_text(F.col("new_value"))
    numeral_ok = text.isNull() | (text.rlike(PLAIN_NUMERAL) & text.try_cast(MONEY).isNotNull())
    return changes.where(F.col("field").isin(*CHANGE_FIELDS)
                         & ((F.col("field") != "monthly_charges") | numeral_ok))


def winning_changes(changes: DataFrame, fields: tuple[str, ...] = CHANGE_FIELDS) -> DataFrame:
    """One row per subscriber: for each of ``fields`` its latest-effective change, or NULL.

    ``<field>`` is a struct of the cleaned value and when it took effect.
    """
    changes = usable_changes(changes).where(F.col("field").isin(*fields))
    picks = []
    for field in fields:
        order = F.when(F.col("field") == field, F.struct("changed_at", "change_id"))
        value = F.struct(cleaned_change_value(field).alias("value"),
                         F.col("changed_at").alias("changed_at"))
        picks.append(F.max_by(value, order).alias(field))
    return changes.groupBy("subscriber_id").agg(*picks)


def base_rows(clean: DataFrame) -> DataFrame:
    """Each subscriber's latest cleaned row."""
    return latest_rows(clean, "subscriber_id", "extracted_at")


# Most whole rows, notes included, that one task sorts, on average.
TASK_ROWS = 200_000


def for_sorting(clean: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Cleaned rows, dealt out by subscriber so that no task that picks latest rows reads and sorts too many.

    The latest row of a subscriber is found by sorting whole rows.  Where the session's
    number of shuffle partitions would give a task more than ``task_rows`` of them, they go
    to more tasks, so a task's memory does not grow with the extract.
    """
    tasks = -(-clean.count() // task_rows)
    partitions = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return clean.repartition(tasks, "subscriber_id") if tasks > partitions else clean


def apply_winners(base: DataFrame, winners: DataFrame, keep_base: tuple[str, ...] = ()) -> DataFrame:
    """Base rows with the winning changes that took effect after each base row.

    Adds ``last_changed_at``, the latest applied change (NULL if none).  Columns
    named in ``keep_base`` are also returned as ``base_<name>``, unchanged.
    Changes for subscribers with no base row are ignored.
    """
    w = winners.alias("w")
    b = base.alias("b")
    joined = b.join(w, F.col("b.subscriber_id") == F.col("w.subscriber_id"), "left")
    changed = [f for f in CHANGE_FIELDS if f in winners.columns]
    applied = {f: (F.col(f"w.{f}.changed_at") > F.col("b.extracted_at")) for f in changed}
    out = []
    for c in base.columns:
        if c in applied:
            out.append(F.when(F.coalesce(applied[c], F.lit(False)), F.col(f"w.{c}.value"))
                       .otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"b.{c}").alias(c))
    last = F.greatest(*[F.when(applied[f], F.col(f"w.{f}.changed_at")) for f in changed],
                      F.lit(None).cast("timestamp"))
    out.append(last.alias("last_changed_at"))
    out += [F.col(f"b.{c}").alias(f"base_{c}") for c in keep_base]
    return joined.select(*out)


def merge_subscriber_changes(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state: one row per subscriber, latest changes applied."""
    return apply_winners(base_rows(for_sorting(clean)), winning_changes(changes))


def contract_migration_counts(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscribers whose contract ended different from where it began, by old and new."""
    merged = apply_winners(base_rows(clean), winning_changes(changes), keep_base=("contract",))
    moved = merged.where(~F.col("base_contract").eqNullSafe(F.col("contract")))
    return (moved.groupBy(F.col("base_contract").alias("from_contract"),
                          F.col("contract").alias("to_contract"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("subscribers"))
            .orderBy(F.asc_nulls_first("from_contract"), F.asc_nulls_first("to_contract")))


def churn_events(changes: DataFrame) -> DataFrame:
    """Changes that record a customer leaving: field 'churn', new value yes in any case."""
    value = F.lower(trimmed("new_value"))
    return changes.where((F.col("field") == "churn") & (value == "yes"))


def monthly_churn_events(changes: DataFrame) -> DataFrame:
    """Churn events and churning subscribers per UTC calendar month of changed_at.

    Re-sent copies share their change_id and count once.
    """
    events = churn_events(changes).select(
        "change_id", "subscriber_id", utc_month("changed_at").alias("month"))
    return (events.groupBy("month")
            .agg(F.countDistinct("change_id").cast("bigint").alias("churn_events"),
                 F.countDistinct("subscriber_id").cast("bigint").alias("subscribers"))
            .orderBy("month"))


def change_feed_audit(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Per field of the change feed: copies, orphans, stale, late and NULL-valued changes.

    Copies of a change are folded first (one row per change_id with its copy
    count); each change is then matched to its subscriber's facts from the
    extract: whether any row exists, and the latest extracted_at among rows
    cleaning keeps.
    """
    per_change = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("subscriber_id").alias("subscriber_id"),
        F.first("field").alias("field"),
        F.first("new_value").alias("new_value"),
        F.first("changed_at").alias("changed_at"),
        F.first("arrived_at").alias("arrived_at"),
    )
    subscribers = extract.groupBy("subscriber_id").agg(
        F.max(F.when(reject_reason().isNull(), F.col("extracted_at"))).alias("_latest_clean"),
        F.lit(True).alias("_known"))
    matched = per_change.join(subscribers, "subscriber_id", "left")
    orphan = matched["_known"].isNull()
    stale = ~orphan & (F.col("_latest_clean").isNull()
                       | (F.col("changed_at") <= F.col("_latest_clean")))
    late = F.col("arrived_at") > F.col("changed_at") + F.expr("INTERVAL 24 HOURS")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (matched.groupBy("field").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        n(orphan).alias("orphans"),
        n(stale).alias("stale"),
        n(late).alias("late"),
        n(F.col("new_value").isNull()).alias("null_values"))
        .select("field", "rows", "changes", (F.col("rows") - F.col("changes")).alias("resent"),
                "orphans", "stale", "late", "null_values")
        .orderBy(F.asc_nulls_first("field")))
