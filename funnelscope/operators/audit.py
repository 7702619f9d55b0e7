"""Cohort eligibility checks and detection of lead anomalies that need manual review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from funnelscope.functions.columns import (
    collect_map,
    constant,
    with_columns_no_pushdown,
)
from funnelscope.functions.labels import TOTAL, fill_null
from funnelscope.functions.text import is_blank, null_if_empty
from funnelscope.functions.times import format_date, as_date, format_datetime
from funnelscope.operators.attribution import assigned_owner, with_owners
from funnelscope.operators.mentions import with_tagged_advisors
from funnelscope.operators.ordered import with_row_number
from funnelscope.operators.roster import Roster

# Anomaly kinds, in digest display order.
MULTIPLE_ADVISORS = "varias_asesores"
LATE_RULING = "dictamen_posterior"
RULING_WITHOUT_STATUS = "dictamen_sin_estatus"
MISSING_RULING = "sin_fecha_dictamen"
MISSING_STATUS = "sin_estatus"
MISSING_ADVISOR = "sin_asesor"
MISSING_CARD = "no_encontrados"

ANOMALY_KINDS = (
    MULTIPLE_ADVISORS,
    LATE_RULING,
    RULING_WITHOUT_STATUS,
    MISSING_RULING,
    MISSING_STATUS,
    MISSING_ADVISOR,
    MISSING_CARD,
)


def screen_cohort(
    cohort: DataFrame, cards: DataFrame, last_ruling_day: date | None
) -> DataFrame:
    """Left-join cohort leads to their cards and add the ``has_card`` and ``ruled_late`` flags.

    A lead with a ruling after ``last_ruling_day`` belongs to a later period. A missing or
    unparseable ruling date is not considered late.
    """
    ruled_late = coalesce(col("ruling_date") > lit(last_ruling_day), lit(False))
    return cohort.join(cards, "lead_id", "left").withColumns(
        {"has_card": isnotnull("fetched_at"), "ruled_late": ruled_late}
    )


def filter_eligible_leads(screened: DataFrame) -> DataFrame:
    """Return the screened leads eligible for a history rebuild, including incomplete ones."""
    return screened.where("has_card AND NOT ruled_late")


def _anomaly_kinds(advisor_count: Column) -> Column:
    """Return a screened lead's anomaly kinds. Ineligible leads get only their exclusion reason."""
    no_ruling = is_blank("ruling_raw")
    no_status = is_blank("business_status")
    eligible_lead_kinds = array(
        when(advisor_count > 1, MULTIPLE_ADVISORS).when(
            advisor_count == 0, MISSING_ADVISOR
        ),
        when(no_ruling, MISSING_RULING).when(no_status, RULING_WITHOUT_STATUS),
        when(no_status, MISSING_STATUS),
    )
    return (
        when(~col("has_card"), lit([MISSING_CARD]))
        .when(col("ruled_late"), lit([LATE_RULING]))
        .otherwise(array_compact(eligible_lead_kinds))
    )


def find_anomalies(screened: DataFrame) -> DataFrame:
    """Return one row per lead and anomaly ``kind``. The input must include ``tag_dates``."""
    anomalies = with_owners(screened).withColumn(
        "kind", explode(_anomaly_kinds(size("tag_dates")))
    )
    has_owner_conflict = col("kind") == MULTIPLE_ADVISORS
    return anomalies.select(
        "lead_id",
        "kind",
        when(has_owner_conflict, assigned_owner()).alias("owner"),
        when(has_owner_conflict, col("criterion")).alias("criterion"),
        when(col("kind") == LATE_RULING, col("ruling_date")).alias("ruling_date"),
    )


def build_review_list(screened: DataFrame, roster: Roster) -> DataFrame:
    """Return one row per flagged lead with all its anomaly kinds. Does not require events."""
    with_counts = with_tagged_advisors(screened, roster).withColumn(
        "advisor_count", size("advisors")
    )
    flagged = with_columns_no_pushdown(
        with_counts, {"kinds": sort_array(_anomaly_kinds(col("advisor_count")))}
    )
    return flagged.where(size("kinds") > 0).select(
        "lead_id",
        "origin",
        size("kinds").alias("kind_count"),
        array_join("kinds", ", ").alias("kinds"),
    )


def _format_owner_conflict() -> Column:
    """Format a lead's tagged advisors, assignment decision and mailbox as text.

    Example: 'A (date), B (sin fecha) -> asignado a A (por buzón) | buzón: M'.
    """
    advisors = transform(
        "tag_dates",
        lambda tag: format_string(
            "%s (%s)",
            tag["advisor"],
            fill_null(format_datetime(tag["tagged_ts"]), "sin fecha"),
        ),
    )
    decision = when(isnull("owner"), "empate: cuenta para todos").otherwise(
        format_string("asignado a %s (por %s)", "owner", "criterion")
    )
    outcome = concat_ws(" | buzón: ", decision, null_if_empty("mailbox"))
    return concat_ws(" -> ", array_join(advisors, ", "), outcome)


def format_anomaly_digest(anomalies: DataFrame, tag_dates: DataFrame) -> DataFrame:
    """Format stored anomalies as text: per kind, a heading with its count and one line per lead."""
    kinds = constant(ANOMALY_KINDS, "array<string>")
    kind = col("kind")
    section_no = array_position(kinds, kind).cast("int").alias("section_no")

    kind_counts = (
        anomalies.groupBy("kind")
        .count()
        .agg(collect_map(kind, "count").alias("counts"))
    )
    heading = format_string("%s (%d):", kind, coalesce(col("counts")[kind], lit(0)))
    headings = kind_counts.withColumn("kind", explode(kinds)).select(
        section_no, lit(0).alias("line_no"), heading.alias("line")
    )

    detail = when(kind == MULTIPLE_ADVISORS, _format_owner_conflict()).when(
        kind == LATE_RULING, concat(lit("FECHA DICTAMEN "), format_date("ruling_date"))
    )
    owner_conflicts = tag_dates.where(size("tag_dates") > 1).select(
        "lead_id", "mailbox", "tag_dates"
    )
    lines = (
        with_row_number(anomalies, ["kind"], ["lead_id"], "line_no")
        .join(owner_conflicts, "lead_id", "left")
        .select(section_no, "line_no", concat_ws(": ", "lead_id", detail).alias("line"))
    )
    return headings.unionByName(lines)


def find_leads_without_history(screened_summary: DataFrame) -> DataFrame:
    """Return the leads in the cohort's journey summary that are missing an expected history."""
    reason = when(col("has_card"), "no_movements").otherwise("no_card")
    missing = screened_summary.where(
        "NOT has_card OR (last_ts IS NULL AND NOT ruled_late)"
    )
    return missing.select("lead_id", "origin", reason.alias("reason"))


def summarise_attrition(
    cohort: DataFrame, history_leads: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Count the cohort leads retained in the history and the reports, per origin and in TOTAL.

    Args:
        history_leads: One row per lead with a history, including its ``movements`` count.
    """
    reported = portfolio.select("lead_id").distinct().withColumn("reported", lit(True))
    return (
        cohort.select("lead_id", "origin", "intake_ts")
        .join(history_leads.select("lead_id", "movements"), "lead_id", "left")
        .join(reported, "lead_id", "left")
        .rollup("origin")
        .agg(
            count("*").alias("leads"),
            as_date(F.min("intake_ts")).alias("first_day"),
            as_date(F.max("intake_ts")).alias("last_day"),
            count("movements").alias("history_leads"),
            coalesce(F.sum("movements"), lit(0)).alias("movements"),
            count("reported").alias("reported_leads"),
        )
        .withColumn("origin", fill_null("origin", TOTAL))
    )
