"""Reader for the audit documents that teams saved alongside their history files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    flatten,
    inline,
    lit,
    posexplode,
    reverse,
    schema_of_variant,
    struct,
    transform,
    when,
)

from funnelscope.functions.columns import with_columns_no_pushdown
from funnelscope.functions.payloads import parse_json_strict
from funnelscope.operators.ordered import last_per_key

OWNER, TAG, DROPPED = "owner", "tag", "dropped"

# The subset of audit fields to read. Field names match the saved JSON keys.
_AUDIT_SCHEMA = """struct<
    varias_asesores: array<struct<lead: variant, asignado: string>>,
    etiquetas_asesores: array<struct<
        lead: variant, buzon: string,
        asesores: array<struct<asesor: string, fecha_etiqueta: string>>>>,
    dictamen_posterior_al_corte: struct<leads: array<struct<lead: variant>>>>"""

_ADVISORS_SCHEMA = "array<struct<advisor:string,tagged:string>>"


def _parse_lead_id(lead: Column) -> Column:
    """Parse a JSON integer or a string of digits as a lead ID; return null for anything else."""
    variant_type = schema_of_variant(lead)
    text = lead.try_cast("string")
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return when(is_integer, text.try_cast("long"))


def _entries() -> Column:
    """Concatenate the three arrays in ``document`` under a common schema, preserving order."""
    null_string = lit(None).cast("string")

    def to_entry(
        kind: str, item: Column, advisors: Column, mailbox: Column = null_string
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            _parse_lead_id(item["lead"]).alias("lead_id"),
            advisors.cast(_ADVISORS_SCHEMA).alias("advisors"),
            mailbox.alias("mailbox"),
        )

    def to_advisor_array(advisor: Column) -> Column:
        return array(struct(advisor, null_string))

    assigned = F.filter("document.varias_asesores", lambda item: item["asignado"] != "")
    entry_arrays = array(
        transform(
            assigned,
            lambda item: to_entry(OWNER, item, to_advisor_array(item["asignado"])),
        ),
        transform(
            "document.etiquetas_asesores",
            lambda item: to_entry(TAG, item, item["asesores"], item["buzon"]),
        ),
        transform(
            "document.dictamen_posterior_al_corte.leads",
            lambda item: to_entry(DROPPED, item, to_advisor_array(lit(""))),
        ),
    )
    return flatten(array_compact(entry_arrays))


def read_audits(saved_audits: DataFrame) -> DataFrame:
    """Read ``folder, kind, lead_id, advisor, tagged_ts, mailbox`` from each folder's latest audit.

    ``kind`` is ``owner`` for the owner of a contested lead, ``tag`` for an advisor's tag on a lead,
    or ``dropped`` for a lead excluded due to a late ruling. Entries are deduplicated, keeping the
    last. A malformed audit yields no rows, because an older one would describe a different history.
    """
    latest_df = last_per_key(saved_audits, ["folder"], struct("saved_at", "audit_id"))
    parsed_df = with_columns_no_pushdown(
        latest_df, {"document": parse_json_strict("body", _AUDIT_SCHEMA)}
    )
    exploded_df = parsed_df.select(
        "folder", posexplode(_entries()).alias("place", "entry")
    )
    entries = exploded_df.select("folder", "place", "entry.*").dropna(subset="lead_id")

    keys = ["folder", "kind", "lead_id"]
    reversed_advisors = reverse("advisors")
    unique_advisors = F.filter(
        reversed_advisors,
        lambda x, i: array_position(reversed_advisors["advisor"], x["advisor"])
        == i + 1,
    )
    rows = last_per_key(entries, keys, "place").select(
        *keys, "mailbox", inline(unique_advisors)
    )
    is_timestamp = col("tagged").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z")
    tagged_ts = when(is_timestamp, col("tagged").try_cast("timestamp_ntz")).alias(
        "tagged_ts"
    )
    return rows.select(*keys, "advisor", tagged_ts, "mailbox")
