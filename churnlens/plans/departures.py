"""Who left after the snapshot, what changed before, and whether it spread within accounts.

Base rows, the changes that apply and churn events are those of
:mod:`churnlens.plans.current_state` and :mod:`churnlens.plans.history`. Only subscribers who
had not left at the snapshot count. Each is watched from its base row on until it leaves, or
else until the latest change that applies to anybody.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import MONEY, churned_flag
from churnlens.plans.accounts import size_band
from churnlens.plans.breakdowns import TIE_COLUMNS
from churnlens.plans.current_state import base_rows, cleaned_change_value, usable_changes
from churnlens.plans.history import moments
from churnlens.sources.sinks import write_table

_DAY = 24 * 3600 * 10**6  # in microseconds, as all moments here


def watched(clean: DataFrame, changes: DataFrame, run_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """``subscriber_id``, ``columns``, ``since``, ``until`` and ``left`` of each subscriber watched.

    Both moments are microseconds since 1970; ``left`` tells whether it left at ``until``.
    Subscribers whose base row is later than every change have an ``until`` before ``since``.
    The rows are written under ``run_dir``.
    """
    ties = [c for c in (*TIE_COLUMNS, *columns) if c in clean.columns]
    base = base_rows(clean.select("subscriber_id", "extracted_at", *dict.fromkeys(ties)))
    kept = list(dict.fromkeys(["subscriber_id", "extracted_at", "churn", *columns]))
    b, m = base.select(*kept).alias("b"), moments(changes).select("subscriber_id", "at", "churn").alias("m")
    joined = b.join(m, (F.col("b.subscriber_id") == F.col("m.subscriber_id")) & (F.col("m.at") > F.col("b.extracted_at")), "left")
    rows = joined.groupBy(*[F.col(f"b.{c}") for c in kept]).agg(
        F.min(F.when(F.col("m.churn.value") == "Yes", F.unix_micros("m.at"))).alias("left_at"),
        F.unix_micros(F.max("m.at")).alias("last_change"))
    found = clean.sparkSession.read.schema(rows.schema).parquet(write_table(rows, f"{run_dir}/watched"))
    end = found.agg(F.max("last_change")).first()[0]
    since = F.unix_micros("extracted_at")
    return found.where(~churned_flag()).select(
        "subscriber_id", *columns, since.alias("since"), F.coalesce("left_at", F.lit(end), since).alias("until"),
        F.col("left_at").isNotNull().alias("left"))


# Paths of changes ---------------------------------------------------------------------

def _steps(people: DataFrame, changes: DataFrame) -> DataFrame:
    """Each subscriber's steps while watched: ``nth``, ``at``, ``step``, and the place of the same step before it.

    A changed charge counts as up or down against the one before; other changes as field=value.
    """
    used = usable_changes(changes).where("field != 'churn'")
    c = used.select("subscriber_id", "change_id", "field", F.unix_micros("changed_at").alias("at"),
                    cleaned_change_value("contract").alias("value"), cleaned_change_value("monthly_charges").alias("charge")).alias("c")
    p = people.alias("p")
    applied = p.join(c, (F.col("p.subscriber_id") == F.col("c.subscriber_id")) & (F.col("c.at") > F.col("p.since"))
                     & (~F.col("p.left") | (F.col("c.at") < F.col("p.until"))))
    applied = applied.select("p.subscriber_id", "c.change_id", "c.field", "c.at", "c.value", "c.charge", F.col("p.monthly_charges").alias("first"))
    per_field = Window.partitionBy("subscriber_id", "field").orderBy("at", "change_id")
    # Re-sent copies lie side by side in this order.
    once = applied.withColumn("copy", F.coalesce(F.lag("change_id").over(per_field) == F.col("change_id"), F.lit(False))).where("NOT copy")
    before = F.lag(F.struct("charge")).over(per_field)
    once = once.withColumn("before", F.when(before.isNull(), F.col("first")).otherwise(before["charge"]).cast(MONEY))
    move = F.when(F.col("charge") > F.col("before"), "up").when(F.col("charge") < F.col("before"), "down")
    value = F.when(F.col("field") == "monthly_charges", move).otherwise(F.col("value"))
    steps = once.withColumn("step", F.concat("field", F.lit("="), value)).where("step IS NOT NULL")
    steps = steps.withColumn("nth", F.row_number().over(Window.partitionBy("subscriber_id").orderBy("at", "change_id")))
    same = F.lag("nth").over(Window.partitionBy("subscriber_id", "step").orderBy("nth"))
    return steps.select("subscriber_id", "nth", "at", "step", F.coalesce(same, F.lit(0)).alias("same_before"))


def change_paths_before_churn(clean: DataFrame, changes: DataFrame, run_dir: str, least: int = 2, least_share: float = 0.0001) -> DataFrame:
    """Sequences of changes that subscribers go through before they leave, and how many leave then.

    A path is complete at the moment its steps have first occurred in order; others may lie
    between. The empty path is complete from the start. Paths are grown step by step from
    those that at least ``least`` and ``least_share`` of all leavers complete, since a longer
    path is never more common than its beginning. Each round's completions are written under
    ``run_dir``. A path nobody was watched after has no rate.
    """
    spark = clean.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_table(rows, f"{run_dir}/{name}"))

    people = watched(clean, changes, run_dir, ("monthly_charges",))
    steps = kept(_steps(people, changes), "steps")
    done = people.select("subscriber_id", "left", "until", F.lit("").alias("path"), F.lit(0).alias("nth"), F.col("since").alias("at"))
    enough = max(least, least_share * people.where("left").count())
    days = F.sum(F.greatest(F.col("until") - F.col("at"), F.lit(0)).cast("double")) / _DAY
    found = []
    while True:
        common = done.groupBy("path").agg(F.count_if("left").alias("leavers"), F.count(F.lit(1)).alias("subscribers"), days.alias("days"))
        common = kept(common.where(F.col("leavers") >= enough), "paths")
        if common.isEmpty():
            break
        found.append(common)
        d, s = done.join(common.select("path"), "path", "left_semi").alias("d"), steps.alias("s")
        # The first such step behind the path's end: the same step before it, if any, is part of the path or earlier.
        next_one = (F.col("s.nth") > F.col("d.nth")) & (F.col("s.same_before") <= F.col("d.nth"))
        longer = F.when(F.col("d.path") == "", F.col("s.step")).otherwise(F.concat("d.path", F.lit(" > "), "s.step"))
        done = kept(d.join(s, (F.col("d.subscriber_id") == F.col("s.subscriber_id")) & next_one)
                    .select("d.subscriber_id", "d.left", "d.until", longer.alias("path"), "s.nth", "s.at"), "completions")
    out = found[0] if found else common
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("path", "leavers", "subscribers", F.try_divide(1000.0 * F.col("leavers"), F.col("days")).alias("leavers_per_1000_days"))


# Departures within an account ------------------------------------------------------------

@dataclass(frozen=True)
class Contagion:
    """How long one departure counts for the others, and the time slices that split an account."""

    window: int = 30 * _DAY
    slice: int = 60 * 10**6


def account_churn_spread(clean: DataFrame, changes: DataFrame, run_dir: str, rule: Contagion = Contagion()) -> DataFrame:
    """Departures and days watched of lines exposed to another line's departure, and of the others.

    All lines of an account are exposed at the same times, except that none is exposed by its
    own departure, after which it isn't watched. So the time exposed up to a moment is worked
    out once for each moment at which a line of the account starts or stops being watched; a
    line's own time is the difference between two of them. An account's moments are split by
    time slices, which only pass on their last departure and their sum. So no task holds an
    account as a whole, however many lines it has.
    """
    people = watched(clean, changes, run_dir, ("account_id",)).where("account_id IS NOT NULL")
    bands = people.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = bands.select("account_id", size_band(F.col("n"), F.col("account_id")).alias("size_band"))
    seen = people.where("until > since")
    ends = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(-1).alias("lines"), F.lit(0).alias("gone")),
                             F.struct(F.col("until").alias("at"), F.lit(1).alias("lines"), F.col("left").cast("int").alias("gone"))))
    marks = (seen.select("account_id", ends.alias("e")).groupBy("account_id", "e.at")
             .agg(F.sum("e.lines").alias("lines"), F.sum("e.gone").alias("gone"))
             .withColumn("slice", F.floor(F.col("at") / rule.slice)))
    earlier = Window.partitionBy("account_id", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    departure = F.when(F.col("gone") > 0, F.col("at"))
    marks = marks.withColumn("previous", F.max(departure).over(earlier))

    # What earlier slices pass on: their last departure, and the time exposed up to it.
    slices_before = Window.partitionBy("account_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    span = lambda a, b: F.when(a.isNull(), 0).otherwise(F.least(b - a, F.lit(rule.window)))
    slices = marks.groupBy("account_id", "slice").agg(
        F.min(departure).alias("first"), F.max(departure).alias("last"),
        F.sum(F.when(F.col("gone") > 0, span(F.col("previous"), F.col("at")))).alias("within"))
    slices = slices.withColumn("carried", F.max("last").over(slices_before))
    gap = F.when(F.col("first").isNotNull(), span(F.col("carried"), F.col("first"))).otherwise(0)
    slices = slices.withColumn("gap", gap).withColumn("exposed_before", F.coalesce(F.sum(F.col("gap") + F.coalesce("within", F.lit(0))).over(slices_before), F.lit(0)))

    marks = marks.join(slices.select("account_id", "slice", "carried", "gap", "exposed_before"), ["account_id", "slice"])
    inside = F.coalesce(F.sum(F.when(F.col("gone") > 0, span(F.col("previous"), F.col("at")))).over(earlier), F.lit(0))
    last = F.coalesce("previous", "carried")
    up_to_last = F.col("exposed_before") + F.when(F.col("previous").isNotNull(), F.col("gap") + inside).otherwise(0)
    marks = marks.withColumns({"exposed_time": up_to_last + span(last, F.col("at")),
                               "near": F.coalesce(F.col("at") - last <= rule.window, F.lit(False))})
    exact = lambda c: F.sum(F.col("lines").cast("decimal(18,0)") * F.col(c).cast("decimal(18,0)"))
    accounts = marks.groupBy("account_id").agg(
        exact("at").alias("all_time"), exact("exposed_time").alias("exposed_time"),
        F.sum("gone").alias("gone"), F.sum(F.when(F.col("near"), F.col("gone")).otherwise(0)).alias("gone_exposed"))
    sums = accounts.join(bands, "account_id").groupBy("size_band").agg(*[F.sum(c).alias(c) for c in ("all_time", "exposed_time", "gone", "gone_exposed")])
    both = F.inline(F.array(
        F.struct(F.lit(False).alias("exposed"), (F.col("all_time") - F.col("exposed_time")).alias("time"), (F.col("gone") - F.col("gone_exposed")).alias("departures")),
        F.struct(F.lit(True).alias("exposed"), F.col("exposed_time").alias("time"), F.col("gone_exposed").alias("departures"))))
    days = F.col("time").cast("double") / _DAY
    return sums.select("size_band", both).where("time > 0").select(
        "size_band", "exposed", days.alias("subscriber_days"), "departures", (1000.0 * F.col("departures") / days).alias("departures_per_1000_days"))
