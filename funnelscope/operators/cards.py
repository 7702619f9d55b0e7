"""Operators for lead cards, the snapshots of each lead's CRM attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    equal_null,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from funnelscope.functions.numbers import parse_money
from funnelscope.functions.payloads import format_custom_field, filter_non_empty
from funnelscope.functions.text import normalize_text, normalize_str, null_if_empty
from funnelscope.functions.times import as_date, epoch_to_local_time, parse_timestamp
from funnelscope.operators.ordered import (
    Lead,
    OrderedGroups,
    RowNumber,
    Lag,
    last_per_key,
)
from funnelscope.settings import BusinessRules

CARD_TABLE_COLUMNS = (
    "lead_id",
    "created_ts",
    "funnel_id",
    "status_id",
    "mailbox",
    "tags_text",
    "business_status",
    "ruling_raw",
    "ruling_date",
    "amount_raw",
    "amount",
    "loss_reason",
)

# A change in any of these columns starts a new card version.
VERSIONED_COLUMNS = (
    "funnel_id",
    "status_id",
    "mailbox",
    "business_status",
    "amount",
    "tags_text",
)


def _with_field_keys(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn(
        "field_keys", transform("custom_fields_values.field_name", normalize_text)
    )


def _get_custom_field(key: Column) -> Column:
    """Look up a custom field by normalized name, using the last entry if there are duplicates."""
    matches = F.filter(
        "custom_fields_values", lambda _, index: col("field_keys")[index] == key
    )
    return try_element_at(matches, lit(-1))


def decode_cards(fetches: DataFrame, rules: BusinessRules) -> DataFrame:
    """Parse rows with the ``crm_leads`` schema into typed columns, preserving extra columns."""
    field_mapping = {
        "business_status": rules.status_field,
        "ruling_raw": rules.ruling_field,
        "amount_raw": rules.amount_field,
        "loss_reason": rules.loss_reason_field,
        **rules.extra_fields,
    }
    entries = array(
        *(
            _get_custom_field(lit(normalize_str(name)))
            for name in field_mapping.values()
        )
    )
    texts = col("field_texts")
    created_at = col("created_at")
    return (
        _with_field_keys(fetches)
        .withColumn("field_texts", transform(entries, format_custom_field))
        .withColumns(
            {
                column: null_if_empty(texts[index])
                for index, column in enumerate(field_mapping)
            }
        )
        .withColumns(
            {
                "funnel_id": col("pipeline_id"),
                "created_ts": when(created_at != 0, epoch_to_local_time(created_at)),
                "tags_text": null_if_empty(array_join(filter_non_empty("tags"), ", ")),
                "ruling_date": as_date(parse_timestamp("ruling_raw")),
                "amount": parse_money("amount_raw"),
                **{column: parse_money(column) for column in rules.extra_money_columns},
            }
        )
        .drop(
            "pipeline_id",
            "created_at",
            "custom_fields_values",
            "field_keys",
            "field_texts",
        )
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per lead. For pulled cards, ties go to the later page and item."""
    return last_per_key(fetches, ["lead_id"], fetch_order(fetches))


def fetch_order(fetches: DataFrame) -> Column:
    if "page_id" in fetches.columns:
        return struct("fetched_at", "page_id", "item_no")
    return col("fetched_at")


def with_mailbox(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``mailbox``, the name of the responsible user."""
    mailboxes = users.select(
        col("user_id").alias("responsible_user_id"), col("user_name").alias("mailbox")
    )
    return cards.join(mailboxes, "responsible_user_id", "left")


def compare_mailboxes(
    fetches: DataFrame, old_users: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the old and new name of each lead's responsible user, with a ``changed`` flag."""
    cards = get_latest_fetches(fetches).selectExpr(
        "lead_id", "responsible_user_id AS user_id"
    )
    with_new_names = cards.join(users.toDF("user_id", "mailbox"), "user_id", "left")
    joined = with_new_names.join(
        old_users.toDF("user_id", "old_mailbox"), "user_id", "left"
    )
    changed = ~equal_null("mailbox", "old_mailbox")
    return joined.select(
        "lead_id", "user_id", "mailbox", "old_mailbox", changed.alias("changed")
    )


def get_current_cards(
    fetches: DataFrame, users: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Return the latest decoded card for each lead.

    Cards are decoded before deduplication, so notes and other unused fields are never
    shuffled.
    """
    return with_mailbox(get_latest_fetches(decode_cards(fetches, rules)), users)


def explode_custom_fields(fetches: DataFrame) -> DataFrame:
    """Explode the current cards' custom fields into ``lead_id, field, field_value`` rows."""
    cards = _with_field_keys(get_latest_fetches(fetches))
    distinct_keys = array_remove(array_distinct("field_keys"), "")
    entries = transform(
        distinct_keys,
        lambda key: struct(key.alias("field"), _get_custom_field(key).alias("entry")),
    )
    return cards.select("lead_id", inline(entries)).select(
        "lead_id",
        "field",
        null_if_empty(format_custom_field(col("entry"))).alias("field_value"),
    )


def summarise_tag_spellings(fetches: DataFrame) -> DataFrame:
    """Return the lead count, spelling count and most common spelling for each normalized tag."""
    tags = get_latest_fetches(fetches).select(array_distinct("tags").alias("spellings"))
    with_keys = tags.withColumn("keys", transform("spellings", normalize_text))
    # Count leads by the first spelling of a key on each card, which avoids a distinct count.
    occurrences = with_keys.select(
        "keys", posexplode("spellings").alias("index", "spelling")
    ).withColumn("tag_key", get("keys", "index"))
    is_first = array_position("keys", col("tag_key")) == col("index") + 1
    per_spelling = occurrences.groupBy("tag_key", "spelling").agg(
        count("*").alias("cards"), count_if(is_first).alias("leads")
    )
    return (
        per_spelling.where(col("tag_key") != "")
        .groupBy("tag_key")
        .agg(
            F.sum("leads").alias("leads"),
            count("*").alias("spellings"),
            min_by("spelling", struct(-col("cards"), "spelling")).alias(
                "usual_spelling"
            ),
        )
    )


def build_card_versions(
    fetches: DataFrame, users: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Build SCD Type 2 card history: one row per run of consecutive fetches with equal values."""
    values = struct(*VERSIONED_COLUMNS)
    cards = with_mailbox(decode_cards(fetches, rules), users)
    deduplicated = cards.select("lead_id", "fetched_at", *VERSIONED_COLUMNS).distinct()
    versions = (
        OrderedGroups.of(
            deduplicated,
            ["lead_id"],
            ["fetched_at"],
            sized_like=fetches,
            is_costly=True,
        )
        .annotate(earlier=Lag(values))
        .transform(lambda df: df.where(~values.eqNullSafe(col("earlier"))))
        .annotate(version_no=RowNumber(), valid_to=Lead("fetched_at"))
    )
    return versions.rows.select(
        "lead_id",
        "version_no",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        *VERSIONED_COLUMNS,
    )
