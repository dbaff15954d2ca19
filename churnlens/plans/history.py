"""Subscribers' states over time, and reports on what changed after the snapshot.

A subscriber starts in its base row's state; every moment at which changes took effect
after that row was extracted gives the next one. Base rows and the changes that apply are
those of :mod:`churnlens.plans.current_state`. Everything after the join stays with the
subscriber's rows: windows and per-month picks need no further shuffle by subscriber.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import MONEY, REPORT, churned_flag, exact_pct
from churnlens.functions.time import utc_month
from churnlens.operators.shares import with_shares
from churnlens.plans.breakdowns import TIE_COLUMNS
from churnlens.plans.current_state import (
    CHANGE_FIELDS,
    apply_winners,
    base_rows,
    cleaned_change_value,
    usable_changes,
    winning_changes,
)
from churnlens.sources.sinks import write_table


def moments(changes: DataFrame) -> DataFrame:
    """One row per subscriber and moment: each attribute's change then, or NULL.

    Of an attribute's changes at one moment the one with the largest change_id counts, so
    re-sent copies change nothing.
    """
    picks = [F.max_by(F.struct(cleaned_change_value(f).alias("value")),
                      F.when(F.col("field") == f, F.col("change_id"))).alias(f)
             for f in CHANGE_FIELDS]
    return usable_changes(changes).groupBy("subscriber_id", F.col("changed_at").alias("at")).agg(*picks)


def states(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """``subscriber_id``, ``at``, ``state``, ``before``: every state a subscriber was in.

    ``before`` is the state until ``at``, NULL for the base row's own.
    """
    base = base_rows(clean.select("subscriber_id", "extracted_at", *CHANGE_FIELDS))
    first = F.struct(*[F.col(f"b.{f}").alias(f) for f in CHANGE_FIELDS])
    joined = (base.alias("b").join(
        moments(changes).alias("m"),
        (F.col("b.subscriber_id") == F.col("m.subscriber_id")) & (F.col("m.at") > F.col("b.extracted_at")), "left")
        .select("b.subscriber_id", "b.extracted_at", "m.at", first.alias("first"),
                *[F.col(f"m.{f}").alias(f) for f in CHANGE_FIELDS]))
    in_order = Window.partitionBy("subscriber_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def now(field: str) -> Column:
        latest = F.last(field, ignorenulls=True).over(so_far)
        return F.when(latest.isNull(), F.col(f"first.{field}")).otherwise(latest["value"]).alias(field)

    found = (joined.withColumns({"state": F.struct(*[now(f) for f in CHANGE_FIELDS]),
                                 "nth": F.row_number().over(in_order)})
             .withColumn("before", F.coalesce(F.lag("state").over(in_order), "first")))
    start = F.struct(F.col("extracted_at").alias("at"), F.col("first").alias("state"),
                     F.when(F.lit(False), F.col("first")).alias("before"))
    change = F.struct("at", "state", "before")
    return found.select("subscriber_id", F.inline(
        F.when(F.col("at").isNull(), F.array(start))
        .when(F.col("nth") == 1, F.array(start, change))
        .otherwise(F.array(change))))


def subscriber_history(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: a longest period in which no tracked attribute changes."""
    begins = states(clean, changes).where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    until = F.lead("at").over(Window.partitionBy("subscriber_id").orderBy("at"))
    return (begins.withColumn("valid_to", until)
            .select("subscriber_id", F.col("at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    *[F.col(f"state.{f}").alias(f) for f in CHANGE_FIELDS]))


def monthly_revenue_lost(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscribers leaving per UTC month, priced at their charge at that moment.

    A repeated 'Yes' is no event; a subscriber who came back can leave again.
    """
    left = churned_flag("state.churn") & ~churned_flag("before.churn")
    return (states(clean, changes).where(F.col("before").isNotNull() & left)
            .groupBy(utc_month("at").alias("month"))
            .agg(F.count(F.lit(1)).alias("churn_events"),
                 F.sum("state.monthly_charges").cast(REPORT).alias("monthly_revenue_lost"))
            .orderBy("month"))


def monthly_revenue_bridge(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """How recurring revenue moved in each UTC month in which changes took effect.

    A subscriber pays its monthly charge unless it has churned. The base rows' revenue is
    the opening of the first month.
    """
    started = F.col("before").isNull()
    per_month = (states(clean, changes)
                 .groupBy("subscriber_id", F.when(~started, utc_month("at")).alias("month"))
                 .agg(F.min_by("before", "at").alias("a"), F.max_by("state", "at").alias("z")))
    zero = F.lit(0).cast(MONEY)
    was, is_ = (F.coalesce(f"{s}.monthly_charges", zero) for s in "az")
    gone_before, gone = churned_flag("a.churn"), churned_flag("z.churn")
    stays = ~gone_before & ~gone & F.col("month").isNotNull()

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), zero)

    moved = per_month.groupBy("month").agg(
        total(F.col("month").isNull() & ~gone, is_).alias("base"),
        total(F.col("month").isNotNull() & ~gone_before & gone, was).alias("lost"),
        total(gone_before & ~gone, is_).alias("regained"),
        total(stays & (is_ > was), is_ - was).alias("increases"),
        total(stays & (is_ < was), was - is_).alias("decreases"))
    # One row per calendar month, so one task holds them all.
    net = F.col("base") - F.col("lost") + F.col("regained") + F.col("increases") - F.col("decreases")
    closing = F.sum(net).over(Window.orderBy(F.asc_nulls_first("month")))
    money = ("opening_revenue", "lost", "regained", "increases", "decreases", "closing_revenue")
    return (moved.withColumn("closing_revenue", closing).withColumn("opening_revenue", F.col("closing_revenue") - net)
            .where(F.col("month").isNotNull())
            .select("month", *[F.col(c).cast(REPORT).alias(c) for c in money])
            .orderBy("month"))


def charge_change_churn(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Churn since the snapshot of subscribers whose charge rose, and of the others.

    Only those who had not left at the snapshot count.
    """
    base = base_rows(clean.select("subscriber_id", "extracted_at", *TIE_COLUMNS[:3]))
    merged = apply_winners(base, winning_changes(changes, ("churn", "monthly_charges")),
                           keep_base=("churn", "monthly_charges"))
    rose = F.coalesce(F.col("monthly_charges") > F.col("base_monthly_charges"), F.lit(False))
    return (merged.where(~churned_flag("base_churn")).groupBy(rose.alias("charge_rose"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned_flag()).alias("churned"))
            .withColumn("churn_rate", exact_pct("churned", "customers"))
            .orderBy("charge_rose"))


def churn_score_backtest(clean: DataFrame, changes: DataFrame, scores: DataFrame, run_dir: str) -> DataFrame:
    """Later churn of subscribers who had not left at the snapshot, by tenth of their score.

    ``scores`` has ``subscriber_id`` and ``churn_probability``. The rows are sorted in
    parallel and written under ``run_dir`` with their place; a place in the whole ranking
    is then one in a part plus the sizes of the parts before, so no task ranks everybody.
    """
    base = base_rows(clean.select("subscriber_id", "extracted_at", "churn"))
    later = apply_winners(base, winning_changes(changes, ("churn",)), keep_base=("churn",))
    rows = (later.where(~churned_flag("base_churn")).join(scores, "subscriber_id")
            .select("churn_probability", churned_flag().alias("left"))
            .orderBy(F.desc("churn_probability")).withColumn("place", F.monotonically_increasing_id()))
    ranked = clean.sparkSession.read.schema(rows.schema).parquet(write_table(rows, f"{run_dir}/ranked"))
    ranked = ranked.select("left", F.shiftright("place", 33).alias("part"), (F.col("place") % 2**33).alias("nth"))
    parts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per sorted part
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))
    place = F.col("ahead") + F.col("nth")
    # The first ``total % 10`` groups hold one more than the others.
    decile = F.expr("""CASE WHEN place < total % 10 * (total div 10 + 1) THEN place div (total div 10 + 1)
                       ELSE total % 10 + (place - total % 10 * (total div 10 + 1)) div (total div 10) END + 1""")
    groups = (ranked.join(parts, "part").withColumn("place", place).groupBy(decile.cast("int").alias("decile"))
              .agg(F.count(F.lit(1)).alias("subscribers"), F.count_if("left").alias("churned_later"))
              .withColumn("churn_rate", exact_pct("churned_later", "subscribers")))
    return with_shares(groups, {"pct_of_churned": "churned_later"}).orderBy("decile")
