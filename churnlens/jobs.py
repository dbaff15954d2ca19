"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the delivered tables as ``<table>.parquet``
(``subscriber_extract``, ``subscriber_changes``, ``tenure_bands``).  Analysis
jobs clean the extract lazily inside their own scan, so each reads only the
columns it needs; jobs that produce tables (cleaning, quarantine, publishing,
current state, streams) write them under the session's output folder
(see :mod:`churnlens.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans import (
    accounts,
    approximate,
    audits,
    breakdowns,
    cleaning,
    current_state,
    departures,
    hazards,
    history,
    lifetime,
    modeling,
    notes,
    publish,
    reports,
    services,
    shifts,
)
from churnlens.session import fresh_dir, output_dir
from churnlens.sources.schemas import clean_schema, quarantine_schema
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import EXTRACT, read_changes, read_extract, read_named_extract, table_path


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, banded subscriber rows of the extract in ``data_dir`` (lazy, not written)."""
    return cleaning.clean_subscribers(read_extract(spark, data_dir))


def cleaned_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows without the free-text ``agent_notes``, for jobs that never report them.

    Jobs that pick each subscriber's latest row shuffle whole rows, and the
    notes are most of a row's bytes.  The pick compares them last, so leaving
    them out changes no other value of the picked row.
    """
    return cleaned(spark, data_dir).drop("agent_notes")


# Cleaning and quarantine -------------------------------------------------------------

def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, write the cleaned and quarantined tables, register the view.

    Returns the cleaned table as written.
    """
    out_root = fresh_dir(spark, "cleaning")
    table, _ = cleaning.write_clean_subscribers(spark, read_extract(spark, data_dir), out_root)
    return table


def clean_catalog_subscribers(spark: SparkSession, table: str, rename: Mapping[str, str]) -> DataFrame:
    """Clean an extract delivered as a catalog table, its columns renamed from ``{theirs: ours}``.

    Ends with an error that names every missing column before anything is written.
    """
    extract = read_named_extract(spark, table, rename)
    return cleaning.write_clean_subscribers(spark, extract, fresh_dir(spark, "cleaning"))[0]


def quarantine_invalid_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract rows cleaning rejects to a quarantine table and return them."""
    rejected = cleaning.quarantine_invalid_subscribers(read_extract(spark, data_dir))
    path = write_table(rejected, f"{fresh_dir(spark, 'quarantine')}/quarantine_subscribers")
    return spark.read.schema(quarantine_schema()).parquet(path)


# The fifteen analyses -----------------------------------------------------------------

def churn_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall customers, churned customers and churn rate."""
    return reports.churn_rate_overall(cleaned(spark, data_dir))


def churn_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers per hundred retained customers."""
    return reports.churn_ratio(cleaned(spark, data_dir))


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of each contract, gender and senior group."""
    return reports.customer_distribution(cleaned(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic groups with mean tenure and charges."""
    return reports.segment_profile(cleaned(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract type."""
    return reports.churn_by_contract(cleaned(spark, data_dir))


def churn_by_senior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per senior-citizen flag."""
    return reports.churn_by_senior(cleaned(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure band."""
    return reports.churn_by_tenure(cleaned(spark, data_dir))


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per payment method."""
    return reports.churn_by_payment(cleaned(spark, data_dir))


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of churned against retained customers."""
    return reports.revenue_impact(cleaned(spark, data_dir))


def charge_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge of each outcome against the lowest."""
    return reports.charge_premium(cleaned(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to churn by contract and tenure band."""
    return reports.revenue_at_risk(cleaned(spark, data_dir))


def addon_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on holders split by outcome."""
    return reports.addon_churn(cleaned(spark, data_dir))


def service_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and internet bundles split by outcome."""
    return reports.service_bundle_churn(cleaned(spark, data_dir))


def internet_type_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internet types split by outcome."""
    return reports.internet_type_churn(cleaned(spark, data_dir))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost revenue of month-to-month internet customers: the headline report."""
    return reports.high_risk_segments(cleaned(spark, data_dir))


# Checks on the raw extract ------------------------------------------------------------

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in the extract."""
    return audits.row_count(read_extract(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten delivered rows by subscriber and export time."""
    return audits.preview_rows(read_extract(spark, data_dir))


def null_total_charges_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with no billed total."""
    return audits.null_total_charges_audit(read_extract(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types of the numeric columns as delivered and after cleaning."""
    raw = spark.read.parquet(table_path(data_dir, EXTRACT))
    return audits.column_types(spark, raw, cleaned(spark, data_dir))


def service_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone service, internet service and churn of every cleaned row."""
    return cleaned(spark, data_dir).select("phone_service", "internet_service", "churn")


def extract_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per export day."""
    return audits.extract_arrival_profile(read_extract(spark, data_dir))


def subscriber_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, untrimmed, distinct and unparseable values per extract column."""
    return audits.subscriber_quality_profile(read_extract(spark, data_dir))


def duplicate_subscriber_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers delivered more than once."""
    return audits.duplicate_subscriber_audit(read_extract(spark, data_dir))


# Finer breakdowns ----------------------------------------------------------------------

def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per value of every categorical attribute."""
    return breakdowns.churn_by_attribute(cleaning.valid_subscribers(read_extract(spark, data_dir)))


def churn_by_contract_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract and tenure band."""
    return breakdowns.churn_by_contract_tenure(cleaned(spark, data_dir))


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rates with all subtotals over contract, band and internet service."""
    return breakdowns.churn_rate_cube(cleaned(spark, data_dir))


def addon_count_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by number of add-ons held."""
    return breakdowns.addon_count_churn(cleaned(spark, data_dir))


def churn_by_tenure_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per whole month of tenure."""
    return breakdowns.churn_by_tenure_month(cleaned(spark, data_dir))


def churn_by_charge_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lost revenue per monthly-charge band of 20."""
    return breakdowns.churn_by_charge_band(cleaned(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers retained after each month of tenure."""
    return breakdowns.retention_curve(cleaned(spark, data_dir))


def retention_curve_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure retention curve of each contract type."""
    return breakdowns.retention_curve_by_contract(cleaned(spark, data_dir))


def churn_by_payment_within_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per payment method inside each contract type."""
    return breakdowns.churn_by_payment_within_contract(cleaned(spark, data_dir))


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained first-year month-to-month internet subscribers to target."""
    return breakdowns.retention_target_list(current_state.for_sorting(cleaned_without_notes(spark, data_dir)))


def revenue_at_risk_by_contract_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to churn by contract and internet type."""
    return breakdowns.revenue_at_risk_by_contract_internet(cleaned(spark, data_dir))


def contract_conversion_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost revenue that moving month-to-month customers to one-year contracts could recover."""
    return breakdowns.contract_conversion_savings(cleaned(spark, data_dir))


def churned_share_by_internet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each internet type's share of churned customers and lost revenue."""
    return breakdowns.churned_share_by_internet_type(cleaned(spark, data_dir))


# Billing accounts ----------------------------------------------------------------------

def revenue_at_risk_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and lost revenue per billing account."""
    return accounts.revenue_at_risk_by_account(cleaned(spark, data_dir))


def top_accounts_by_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty accounts losing the most revenue to churn."""
    return accounts.top_accounts_by_lost_revenue(cleaned(spark, data_dir))


def churn_by_account_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by number of lines on the billing account."""
    return accounts.churn_by_account_size(cleaned(spark, data_dir))


# Current state after the change feed ---------------------------------------------------

def reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with only the columns that settle which of a subscriber's rows is the latest."""
    return cleaned(spark, data_dir).select("subscriber_id", "extracted_at", *breakdowns.TIE_COLUMNS)


def current_subscribers(spark: SparkSession, data_dir: str, whole: bool = True) -> DataFrame:
    """Current subscriber state (lazy, not written); ``whole=False`` has the reported columns only."""
    clean = (cleaned if whole else reported)(spark, data_dir)
    return current_state.merge_subscriber_changes(clean, read_changes(spark, data_dir))


def merge_subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current subscriber state as a table and return it."""
    merged = current_subscribers(spark, data_dir)
    path = write_table(merged, f"{fresh_dir(spark, 'current_state')}/current_subscribers")
    return spark.read.schema(merged.schema).parquet(path)


def current_churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract on the current state."""
    return reports.churn_by_contract(current_subscribers(spark, data_dir, whole=False))


def current_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned against retained revenue on the current state."""
    return reports.revenue_impact(current_subscribers(spark, data_dir, whole=False))


def current_high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline lost-revenue breakdown on the current state."""
    return reports.high_risk_segments(current_subscribers(spark, data_dir, whole=False))


def contract_migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose contract changed since the snapshot, by old and new contract."""
    return current_state.contract_migration_counts(reported(spark, data_dir),
                                                   read_changes(spark, data_dir))


def monthly_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events per calendar month from the change feed."""
    return current_state.monthly_churn_events(read_changes(spark, data_dir))


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, orphans, stale, late and empty changes per field of the change feed."""
    return current_state.change_feed_audit(read_extract(spark, data_dir),
                                           read_changes(spark, data_dir))


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every subscriber's dated history as a table and return it."""
    versions = history.subscriber_history(reported(spark, data_dir), read_changes(spark, data_dir))
    path = write_table(versions, f"{fresh_dir(spark, 'history')}/subscriber_history")
    return spark.read.schema(versions.schema).parquet(path)


def monthly_revenue_lost_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring revenue lost per month to subscribers who left after the snapshot."""
    return history.monthly_revenue_lost(reported(spark, data_dir), read_changes(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost, regained, raised and lowered per month after the snapshot."""
    return history.monthly_revenue_bridge(reported(spark, data_dir), read_changes(spark, data_dir))


def charge_change_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of subscribers whose charge rose after the snapshot, and of the others."""
    return history.charge_change_churn(reported(spark, data_dir), read_changes(spark, data_dir))


def change_paths_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of changes that subscribers often go through before they leave."""
    return departures.change_paths_before_churn(reported(spark, data_dir), read_changes(spark, data_dir),
                                                fresh_dir(spark, "change_paths"))


def account_churn_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an account's other lines leave more often in the month after one has left."""
    clean = cleaned(spark, data_dir).select("subscriber_id", "extracted_at", *breakdowns.TIE_COLUMNS, "account_id")
    return departures.account_churn_spread(clean, read_changes(spark, data_dir), fresh_dir(spark, "churn_spread"))


# Publishing -----------------------------------------------------------------------------

def publish_churn_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract once, publish the fifteen reports, return (report, row_count)."""
    out_root = fresh_dir(spark, "published")
    clean, _ = cleaning.write_clean_subscribers(spark, read_extract(spark, data_dir), out_root)
    return publish.publish_reports(spark, clean, f"{out_root}/reports")


# Approximate summaries ----------------------------------------------------------------

def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate charge quantiles of churned and retained customers."""
    return approximate.approx_charge_quantiles(cleaned(spark, data_dir))


def approx_distinct_customers_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per contract."""
    return approximate.approx_distinct_customers_by_contract(cleaned(spark, data_dir))


# Risk and value ------------------------------------------------------------------------

def churn_hazard_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute raises or lowers the monthly risk of leaving."""
    return hazards.churn_hazard_effects(cleaned(spark, data_dir), fresh_dir(spark, "hazards"))


def subscriber_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months and revenue each retained subscriber is still expected to bring."""
    return lifetime.subscriber_lifetime_value(cleaned(spark, data_dir))


def matched_addon_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of add-on holders against otherwise alike customers without the add-on."""
    return services.matched_addon_effect(cleaned(spark, data_dir))


def service_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of services whose holders churn unusually often or rarely."""
    return services.service_combinations(cleaned(spark, data_dir))


def churn_note_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in agents' notes that mark customers who leave."""
    return notes.churn_note_terms(cleaned(spark, data_dir), fresh_dir(spark, "note_terms"))


def churn_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the daily number of churn events rose or fell for good."""
    return shifts.churn_level_shifts(read_changes(spark, data_dir))


# Models ---------------------------------------------------------------------------------

def model_register(spark: SparkSession) -> str:
    """Where the table of trained churn models lies: ``churn_models`` in the output folder."""
    return f"{output_dir(spark)}/churn_models"


def churn_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and apply the churn model; scores of every subscriber.

    A row of the model register names the data folder, the saved model, its scores and
    its area under the ROC curve over the holdout.
    """
    result = modeling.churn_propensity(cleaned_without_notes(spark, data_dir), fresh_dir(spark, "propensity"))
    modeling.register_model(spark, model_register(spark), data_dir, result)
    return result.scores


def churn_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the subscribers scored as risky at the snapshot left afterwards."""
    run = fresh_dir(spark, "backtest")
    scores = modeling.churn_propensity(cleaned_without_notes(spark, data_dir), run).scores
    return history.churn_score_backtest(reported(spark, data_dir), read_changes(spark, data_dir), scores, run)


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's attributes, ranked by how far they move its predictions.

    Explains the model last trained for the data folder, and trains one if there is none.
    """
    model = modeling.current_model(spark, model_register(spark), data_dir)
    if model is None:
        churn_propensity_scores(spark, data_dir)
        model = modeling.current_model(spark, model_register(spark), data_dir)
    return modeling.churn_driver_ranking(cleaned_without_notes(spark, data_dir), model)


def subscriber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segments of subscribers; writes the assignments, returns the profiles."""
    run = fresh_dir(spark, "segments")
    assignments, profile = modeling.subscriber_clusters(cleaned_without_notes(spark, data_dir),
                                                        run_dir=run)
    write_table(assignments, f"{run}/subscriber_segments")
    return profile
