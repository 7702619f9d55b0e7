"""Data quality queries that audit the report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import audit, quality
from funnelscope.operators.attribution import is_reportable
from funnelscope.plans.trace import TRACE, publish_trace
from funnelscope.queries.defaults import (
    cast_counters_to_int,
    crm_model,
    new_dataset,
    period_model,
)
from funnelscope.session import materialize
from funnelscope.sources.audit_files import AuditFiles


def _write_audit(spark: SparkSession, data_dir: str) -> AuditFiles:
    model = period_model(spark, data_dir)
    audit_files = AuditFiles(new_dataset(spark, "audit").draft())
    audit_files.write(materialize(model.crm.tagged(model.screened), "leads"))
    return audit_files


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audit of missing, dropped, incomplete and shared leads, and read it back."""
    audit_files = _write_audit(spark, data_dir)
    audit_files.version.publish()
    return audit_files.anomalies()


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a text digest of the audit for manual lead correction, and return its lines."""
    audit_files = _write_audit(spark, data_dir)
    lines = audit_files.write_digest()
    audit_files.version.publish()
    return lines


def leads_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lead that needs review, with all of its data quality issues."""
    model = period_model(spark, data_dir)
    return audit.build_review_list(model.screened, model.warehouse.roster)


def missing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort leads that unexpectedly have no history, with the reason for each."""
    model = period_model(spark, data_dir)
    return audit.find_leads_without_history(
        model.crm.journeys(model.screened).summary()
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in the cohort, the history and the reports, per origin."""
    model = period_model(spark, data_dir)
    cohort = materialize(
        model.crm.journeys(model.crm.tagged(model.screened)).summary(), "leads"
    )
    leads_with_history = audit.filter_eligible_leads(cohort).where("movements > 0")
    reportable_leads = leads_with_history.where(
        is_reportable(model.warehouse.business_statuses)
    )
    return audit.summarise_attrition(
        cohort, leads_with_history, model.attribute(reportable_leads)
    )


def lead_report_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rule, if any, that excludes each lead from the live report."""
    model = period_model(spark, data_dir)
    statuses = model.warehouse.business_statuses
    return publish_trace(model, statuses, new_dataset(spark, "trace")).read(TRACE)


def shared_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that the live report attributes to more than one advisor."""
    model = period_model(spark, data_dir)
    return quality.find_shared_leads(model.portfolio(), model.warehouse.roster)


def unlisted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business statuses that occur in the history but cannot be selected for a report."""
    model = period_model(spark, data_dir)
    return quality.find_unlisted_statuses(
        model.history_leads, model.warehouse.business_statuses
    )


def history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose history has missing events or is inconsistent with their card."""
    findings = quality.find_inconsistent_histories(
        crm_model(spark, data_dir).journeys()
    )
    return cast_counters_to_int(findings, "first_gap_step")


def tag_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that the three tag rules attribute differently."""
    crm = crm_model(spark, data_dir)
    return quality.compare_tag_rules(crm.cards, crm.warehouse.roster)


def reversed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that were counted in daily sales but are no longer won."""
    return quality.find_reversed_wins(crm_model(spark, data_dir).journeys())
