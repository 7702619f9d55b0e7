"""Reconstruct each lead's path through the funnels from its card and events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from funnelscope.functions.times import is_at_or_before
from funnelscope.operators.catalog import Catalog
from funnelscope.operators.events import (
    FEED_ORDER,
    LEAD_ADDED,
    STAGE_ID_COLUMNS,
    STATUS_CHANGED,
    filter_events_by_type,
)
from funnelscope.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    RowNumber,
    RunningCount,
)
from funnelscope.settings import WON

# Card columns required to build a journey, and summary columns required to build movements.
JOURNEY_CARD_COLUMNS = ("lead_id", "created_ts", "funnel_id", "status_id")
CREATION_COLUMNS = ("lead_id", "opened_ts", "opened_in")

MOVEMENT_COLUMNS = (
    "lead_id",
    "step",
    "seq",
    "event_ts",
    "funnel",
    "stage",
    "prev_funnel",
    "prev_stage",
)


def _stage_key(funnel_id: str, status_id: str) -> Column:
    """Return the composite stage key as ``struct<funnel_id, status_id>``."""
    return struct(col(funnel_id).alias("funnel_id"), col(status_id).alias("status_id"))


def current_stage_lookups(catalog: Catalog) -> dict[str, Column]:
    """Return catalog lookups for the funnel, stage and category of a lead's ``place``."""
    id_columns = ("place.funnel_id", "place.status_id")
    return {
        "funnel": catalog.funnel(id_columns[0]),
        "stage": catalog.stage(*id_columns),
        "stage_category": catalog.stage_category(*id_columns),
    }


def movement_stage_lookups(catalog: Catalog) -> dict[str, Column]:
    """Return name, category and sort order lookups for a movement's ``STAGE_ID_COLUMNS``."""
    from_columns = STAGE_ID_COLUMNS[:2]
    to_columns = STAGE_ID_COLUMNS[2:]
    return {
        "funnel": catalog.funnel("to_funnel_id"),
        "stage": catalog.stage(*to_columns),
        "stage_category": catalog.stage_category(*to_columns),
        "prev_funnel": catalog.funnel("from_funnel_id"),
        "prev_stage": catalog.stage(*from_columns),
        "funnel_order": catalog.funnel_order("to_funnel_id"),
        "stage_sort": catalog.stage_sort(*to_columns),
    }


def _number_movements(
    movements: OrderedGroups, measures: dict[str, WindowMeasure]
) -> DataFrame:
    numbered = movements.annotate(
        step=RowNumber(), seq=RunningCount("is_change"), **measures
    )
    return numbered.rows.withColumn("seq", expr("if(is_change, seq, 0)"))


@dataclass(frozen=True)
class Journeys:
    """The movements of the leads in ``cards``: a creation row followed by each stage change.

    Creation events are often missing from the feed, so that row is inferred. Its stage comes from
    the first ``lead_added`` event, falling back to the first change's previous stage and then the
    card's stage. Its timestamp is the card's creation time, falling back to the ``lead_added``
    event's. If both are missing, there is no creation row.

    Attributes:
        cards: One decoded card per lead. Events for other leads are ignored.
        events: Decoded events, in any order.
        order: Sort columns for a lead's events, starting with ``event_ts``.
        repeats: Whether ``events`` may contain duplicates.
        busiest: The maximum number of movements per lead in ``events``, if known.
    """

    cards: DataFrame
    events: DataFrame
    catalog: Catalog
    order: tuple[str, ...] = FEED_ORDER
    repeats: bool = True
    busiest: int | None = None

    def summary(self, cutoff: datetime | None = None) -> DataFrame:
        """Return every card with a summary of its journey, optionally as of ``cutoff``.

        Adds ``movements`` (possibly 0), ``first_ts``, ``first_won_ts``, the ``funnel``, ``stage``,
        ``stage_category`` and ``last_ts`` of the last movement, the creation row as ``opened_ts``
        and ``opened_in``, and ``places``, the distinct stages the lead has ever left or entered.
        These come from a single aggregation, so a hot lead's events are reduced map-side instead
        of being collected in one task.
        """
        return self.placed_summary(cutoff).drop("place")

    def placed_summary(self, cutoff: datetime | None = None) -> DataFrame:
        """Return :meth:`summary` with the latest ``place``, for :func:`current_stage_lookups`."""
        created_ts = when(is_at_or_before("opened_ts", cutoff), col("opened_ts"))
        is_won_at_creation = self._is_won("opened_in.funnel_id", "opened_in.status_id")
        last_ts = greatest(created_ts, "last_change.event_ts")
        # Creation sorts first within a second, so a stage change takes precedence on a tie.
        current_stage = when(
            last_ts == col("last_change.event_ts"), col("last_change.place")
        ).when(created_ts.isNotNull(), col("opened_in"))
        # Only ``movements`` is sensitive to duplicates. When it is unused, the optimizer removes
        # the distinct and its shuffle.
        events = self._stage_events.distinct() if self.repeats else self._stage_events
        return (
            self._cards_with(events, cutoff)
            .withColumns(
                {
                    "first_ts": least(created_ts, "first_change"),
                    "last_ts": last_ts,
                    "place": current_stage,
                    "movements": coalesce("changes", lit(0))
                    + created_ts.isNotNull().cast("long"),
                    "first_won_ts": least(
                        "first_won_change", when(is_won_at_creation, created_ts)
                    ),
                }
            )
            .withColumns(current_stage_lookups(self.catalog))
            .drop("first_change", "last_change", "changes", "first_won_change")
        )

    def movements(
        self, *lead_columns: str, leads: DataFrame | None = None
    ) -> OrderedGroups:
        """Return one row per movement, with the names of its previous and new stages.

        Args:
            lead_columns: Columns of ``leads`` to include on each of a lead's rows.
            leads: The rows of :meth:`summary` to rebuild, if the caller has filtered, extended or
                materialized them. Defaults to all leads.
        """
        return self._by_lead(self._rows(leads), self.order, leads, lead_columns)

    def movements_among(self, other_events: DataFrame) -> OrderedGroups:
        """Union :meth:`movements` (flagged by ``is_movement``) with other events in time order.

        Within the same second, the other events sort first.
        """
        rows = self._rows(None).unionByName(other_events, allowMissingColumns=True)
        flagged = rows.withColumn("is_movement", col("is_change").isNotNull())
        return self._by_lead(
            flagged, ("event_ts", "is_movement", *self.order[1:]), None, ()
        )

    def steps(
        self,
        *lead_columns: str,
        leads: DataFrame | None = None,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Return :meth:`movements` with ``step``, ``seq`` and the given window ``measures``.

        ``step`` numbers a lead's rows from 1 in time order. ``seq`` numbers its changes from 1 and
        is 0 on the creation row, which can sort after some changes if the card timestamp is wrong.
        """
        return _number_movements(self.movements(*lead_columns, leads=leads), measures)

    def dealt_steps(
        self,
        *lead_columns: str,
        leads: DataFrame,
        deal: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Build :meth:`steps` in the partitions created by ``deal``. Each lead must fit in a task.

        Only IDs are shuffled and sorted. Names and ``lead_columns`` are added afterwards.

        Args:
            deal: Repartitions a DataFrame by ``keys``, adding those columns if needed. The keys
                must be derived from ``lead_id``.
        """
        by_lead = OrderedGroups.of(deal(self._rows(leads)), keys, self.order, largest=0)
        per_lead = deal(leads.select("lead_id", *lead_columns)).hint("merge")
        return self._with_names(
            _number_movements(by_lead, measures).join(per_lead, list(keys))
        )

    def where(self, condition: Column) -> Journeys:
        """Filter the journeys by a predicate on ``lead_id``."""
        return replace(
            self, cards=self.cards.where(condition), events=self.events.where(condition)
        )

    def aggregate(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate the unordered movements, with names resolved. The result must keep ``lead_id``.

        Leads without a card are filtered out after aggregation, which avoids joining or sorting
        the movements themselves.
        """
        aggregated = agg_func(self._with_names(self._rows(None)))
        return aggregated.join(self.cards.select("lead_id"), "lead_id", "left_semi")

    @cached_property
    def _stage_events(self) -> DataFrame:
        return filter_events_by_type(self.events, LEAD_ADDED, STATUS_CHANGED).select(
            "lead_id",
            *self.order,
            *STAGE_ID_COLUMNS,
            (col("event_type") == STATUS_CHANGED).alias("is_change"),
        )

    def _rows(self, leads: DataFrame | None) -> DataFrame:
        """Return creation rows for ``leads`` and stage changes for all leads, with stages as IDs.

        A creation row has no feed position, so it sorts first within its second.
        """
        events = self._stage_events
        if self.repeats:
            # Leaving ``is_change`` out of the key blocks filter pushdown on it past this shuffle.
            # Creations and changes then reuse the shuffle, so the feed is scanned and parsed once.
            events = events.dropDuplicates(["lead_id", *self.order, *STAGE_ID_COLUMNS])
        leads = self._cards_with(events, None) if leads is None else leads
        creations = leads.where(col("opened_ts").isNotNull()).select(
            "lead_id",
            col("opened_ts").alias("event_ts"),
            lit(False).alias("is_change"),
            col("opened_in.funnel_id").alias("to_funnel_id"),
            col("opened_in.status_id").alias("to_status_id"),
        )
        return events.where("is_change").unionByName(
            creations, allowMissingColumns=True
        )

    def _by_lead(
        self,
        rows: DataFrame,
        order: Sequence[str],
        leads: DataFrame | None,
        lead_columns: Sequence[str],
    ) -> OrderedGroups:
        event_times = self._stage_events.drop("event_id")
        return (
            OrderedGroups.of(
                rows, ["lead_id"], order, event_times, self.repeats, self.busiest
            )
            .join(
                (self.cards if leads is None else leads).select(
                    "lead_id", *lead_columns
                )
            )
            .transform(self._with_names)
        )

    def _with_names(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(movement_stage_lookups(self.catalog))

    def _cards_with(self, events: DataFrame, cutoff: datetime | None) -> DataFrame:
        """Enrich the cards with their inferred creation row and aggregated stage changes."""
        is_change = col("is_change")
        is_change_by_cutoff = is_change & is_at_or_before("event_ts", cutoff)
        to_stage = _stage_key("to_funnel_id", "to_status_id")
        from_stage = _stage_key("from_funnel_id", "from_status_id")
        initial_stage = when(is_change, from_stage).otherwise(to_stage)
        change = struct(*self.order, to_stage.alias("place"))
        is_won = self._is_won("to_funnel_id", "to_status_id")
        per_lead = events.groupBy("lead_id").agg(
            F.min(struct(is_change, *self.order, initial_stage.alias("place"))).alias(
                "opening"
            ),
            F.max(when(is_change_by_cutoff, change)).alias("last_change"),
            count_if(is_change_by_cutoff).alias("changes"),
            F.min(when(is_change_by_cutoff, col("event_ts"))).alias("first_change"),
            F.min(when(is_change_by_cutoff & is_won, col("event_ts"))).alias(
                "first_won_change"
            ),
            concat(collect_set(to_stage), collect_set(from_stage)).alias("places"),
        )
        added_ts = when(~col("opening.is_change"), col("opening.event_ts"))
        card_stage = _stage_key("funnel_id", "status_id")
        derived_columns = {
            "opened_ts": coalesce("created_ts", added_ts),
            "opened_in": coalesce("opening.place", card_stage),
            "places": coalesce(sort_array(array_distinct("places")), array(card_stage)),
        }
        return (
            self.cards.join(per_lead, "lead_id", "left")
            .withColumns(derived_columns)
            .drop("opening")
        )

    def _is_won(self, funnel_id: str, status_id: str) -> Column:
        return self.catalog.stage_category(funnel_id, status_id) == WON
