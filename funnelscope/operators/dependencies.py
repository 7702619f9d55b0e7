"""Dependency tracking to detect which stored leads are stale.

A lead's rows depend on its card and events, the name of its responsible user, and the names of the
funnels and stages it has left or entered (``places``). Each stored lead records those user, funnel
and stage ids, so user or catalog changes can be traced to affected leads without reading events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, equal_null, isnull, lit, when

from funnelscope.operators.catalog import Catalog

DEPENDENCY_COLUMNS = ("lead_id", "places", "responsible_user_id", "mailbox")

# Reasons to rebuild a lead, in priority order. Only the first that applies is reported.
REBUILD_REASONS = NEW, PULLED, CATALOG, USER = ("new", "pulled", "catalog", "user")

# Reasons that affect only the names in a lead's rows.
RENAME_REASONS = (CATALOG, USER)


def with_rebuild_reason(
    target_leads: DataFrame,
    stored_leads: DataFrame,
    pulled_leads: DataFrame,
    users: DataFrame,
    catalogs: tuple[Catalog, Catalog],
) -> DataFrame:
    """Return each target lead with its stored columns and rebuild ``reason`` (null if up to date).

    ``mailbox`` is updated to the user's current name.

    Args:
        target_leads: Each ``lead_id`` that should be stored after this run.
        stored_leads: One row per stored lead, with the ``DEPENDENCY_COLUMNS``.
        pulled_leads: Each ``lead_id`` whose card or events have changed since it was stored.
        users: The current ``crm_users``.
        catalogs: The catalog used to build the stored rows, and the current catalog.
    """
    old_catalog, new_catalog = catalogs
    user_names = users.selectExpr(
        "user_id AS responsible_user_id", "user_name AS _user_name"
    )
    reason = (
        when(isnull("_is_stored"), NEW)
        .when(col("_is_pulled"), PULLED)
        .when(new_catalog.differs_from(old_catalog, "places"), CATALOG)
        .when(~equal_null("mailbox", "_user_name"), USER)
    )
    with_names = stored_leads.join(
        user_names, "responsible_user_id", "left"
    ).withColumn("_is_stored", lit(True))
    return (
        target_leads.join(with_names, "lead_id", "left")
        .join(pulled_leads.withColumn("_is_pulled", lit(True)), "lead_id", "left")
        .withColumns({"reason": reason, "mailbox": col("_user_name")})
        .select(*stored_leads.columns, "reason")
    )


def reason_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the leads for each of the ``REBUILD_REASONS``."""
    return {reason: count_if(col("reason") == reason) for reason in REBUILD_REASONS}
