"""Entity resolution for leads that belong to the same applicant or household.

Leads that share a personal code or phone number are connected by an edge, and each connected
component of the resulting graph is a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    regexp_replace,
    regexp_substr,
)

from funnelscope.functions.text import normalize_text
from funnelscope.operators.components import connected_components
from funnelscope.operators.skew import with_group_totals
from funnelscope.session import materialize
from funnelscope.settings import SourceRules

# The intake cells that identify an applicant, as {column: header}.
IDENTITY_CELLS = {
    "personal_code": "CURP",
    "phone": "TELEFONO",
    "second_phone": "telefono2",
}


def _normalise_phone(column: str) -> Column:
    """Extract the last ten digits. Placeholders made of one repeated digit return null."""
    digits = regexp_replace(column, r"\D+", "")
    return regexp_substr(digits, lit(r"(?!(\d)\1{9})\d{10}\z"))


def extract_lead_identifiers(
    intake: DataFrame, sources: Sequence[SourceRules]
) -> DataFrame:
    """Extract distinct ``lead_id, identifier`` pairs from the ``IDENTITY_CELLS`` of intake rows.

    Placeholder leads are excluded. A row with no identifiers yields a null ``identifier``.
    """
    placeholders = [
        lead for source in sources for lead in source.excluded_leads if lead
    ]
    code = regexp_substr(normalize_text("personal_code"), lit(r"\A[a-z0-9]{18}\z"))
    identifiers = array_compact(
        array(code, _normalise_phone("phone"), _normalise_phone("second_phone"))
    )
    is_valid_lead = isnotnull("lead_id") & ~col("lead_id").cast("string").isin(
        placeholders
    )
    identifier = explode_outer(identifiers).alias("identifier")
    return intake.where(is_valid_lead).select("lead_id", identifier).distinct()


def cluster_leads(identifiers: DataFrame) -> DataFrame:
    """Return each lead's ``cluster_id`` (the cluster's minimum lead id) and ``cluster_size``."""
    identifiers = materialize(identifiers, "identifiers")
    # Linking each lead to the minimum lead per identifier gives the same components as all pairs.
    edges = with_group_totals(
        identifiers.dropna(), "identifier", ["lead_id"], least=F.min("lead_id")
    )
    roots = connected_components(edges.select("lead_id", "least")).toDF(
        "lead_id", "root"
    )

    leads = identifiers.select("lead_id").distinct()
    members = leads.join(roots, "lead_id", "left").select(
        "lead_id", coalesce("root", "lead_id").alias("cluster_id")
    )
    with_sizes = with_group_totals(
        members, "cluster_id", ["lead_id"], cluster_size=count("*")
    )
    return with_sizes.select("lead_id", "cluster_id", "cluster_size")
