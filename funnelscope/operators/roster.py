"""The advisor roster and the three rules for matching advisor names in tags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    contains,
    flatten,
    get,
    size,
    sort_array,
    transform,
)

from funnelscope.functions.columns import ColumnOrName, constant, constant_map
from funnelscope.functions.text import (
    normalize_text,
    normalize_str,
    search_key,
    search_key_str,
)


class Roster:
    """An ordered list of advisor names.

    Each rule evaluates a row against the roster as an array literal and returns the matching names
    in roster order, so matching requires no join or shuffle.
    """

    def __init__(self, advisors: Sequence[str]) -> None:
        self.advisors = tuple(advisors)

    @cached_property
    def names(self) -> Column:
        """All advisor names as an array literal."""
        return constant(self.advisors, "array<string>")

    def named_by(self, tags: ColumnOrName) -> Column:
        """Return the advisors matched in an array of tags (the ownership rule).

        Case, accents and spacing are ignored. Within a tag, a name that is a substring of another
        matched name is excluded: a tag that matches JULIANA SOL does not also match ANA SOL.
        """
        keys = [normalize_str(advisor) for advisor in self.advisors]
        keys_array = constant(keys, "array<string>")

        def drop_substring_matches(matches: Column) -> Column:
            return F.filter(
                matches,
                lambda key: size(F.filter(matches, lambda other: other.contains(key)))
                == 1,
            )

        matches_per_tag = transform(
            transform(tags, normalize_text),
            lambda tag: F.filter(keys_array, lambda key: tag.contains(key)),
        )
        matched_keys = flatten(transform(matches_per_tag, drop_substring_matches))
        index_by_key = constant_map(
            {key: i for i, key in enumerate(keys)}, "string", "int"
        )
        sorted_indices = sort_array(
            array_distinct(transform(matched_keys, lambda key: index_by_key[key]))
        )
        return coalesce(transform(sorted_indices, lambda i: self.names[i]), array())

    def spelled_in(self, tags_text: ColumnOrName) -> Column:
        """Return the advisors whose name appears verbatim in the text (the report rule)."""
        return F.filter(self.names, lambda advisor: contains(tags_text, advisor))

    def found_in(self, tags_text: ColumnOrName) -> Column:
        """Return the advisors matched in the text, ignoring case and accents (the search rule)."""
        keys_array = constant(
            [search_key_str(advisor) for advisor in self.advisors], "array<string>"
        )

        def find_matches(text: Column) -> Column:
            return F.filter(self.names, lambda _, i: text.contains(get(keys_array, i)))

        # Wrap the search key in a one-element array so it is evaluated once, not once per advisor.
        return flatten(
            transform(array_compact(array(search_key(tags_text))), find_matches)
        )
