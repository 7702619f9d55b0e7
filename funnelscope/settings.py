"""Deployment settings: the reporting period, intake sources and business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

# The business uses a fixed UTC offset all year (no daylight saving time).
UTC_OFFSET = timedelta(hours=-6)

# The report categories, in display order.
WON = "GANADOS"
OFFER = "OFERTA"
OFFER_WAITING = "OFERTA EN ESPERA"
DOCUMENTATION = "DOCUMENTACION"
CAPTURED = "CAPTURADO"
LOST = "LEAD PERDIDO"
NO_CAPACITY = "SIN CAPACIDAD"
DEFERRED = "BIMESTRE"

OPEN_CATEGORIES = (OFFER, OFFER_WAITING, DOCUMENTATION, CAPTURED)
CLOSABLE_CATEGORIES = (WON, *OPEN_CATEGORIES, LOST)
CATEGORIES = (*CLOSABLE_CATEGORIES, NO_CAPACITY, DEFERRED)

# The stage names that belong to each category.
CATEGORY_STAGES = {
    WON: ("otorgado", "leads ganados"),
    OFFER: ("oferta",),
    OFFER_WAITING: ("oferta en espera",),
    DOCUMENTATION: ("documentacion",),
    CAPTURED: ("capturado",),
    LOST: ("lead perdido", "no interesado"),
    NO_CAPACITY: ("sin capacidad", "sin capacidad (cartera)"),
}


class SettingsError(ValueError):
    """Raised when a job's settings are missing or invalid."""


def local_now() -> datetime:
    """Return the current local time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone(UTC_OFFSET)).replace(tzinfo=None, microsecond=0)


def parse_day(value: date | str) -> date:
    """Parse a date formatted as ``2026-09-29`` or ``29/09/2026``."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    text = str(value).strip()
    try:
        return datetime.strptime(text, "%d/%m/%Y" if "/" in text else "%Y-%m-%d").date()
    except ValueError:
        raise SettingsError(
            f"{value!r} is not a day: write yyyy-mm-dd or dd/mm/yyyy"
        ) from None


@dataclass(frozen=True)
class Period:
    """An inclusive range of local dates, open-ended if ``end`` is ``None``."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise SettingsError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def parse(cls, start: date | str, end: date | str | None = None) -> Period:
        return cls(parse_day(start), parse_day(end) if end else None)

    @property
    def last_day(self) -> date:
        """The end date. Raises :class:`SettingsError` if the period is open-ended."""
        if self.end is None:
            raise SettingsError(f"the period that starts on {self.start} has no end")
        return self.end

    @property
    def cutoff(self) -> datetime:
        """The last second of the period."""
        return datetime.combine(self.last_day, time(23, 59, 59))


@dataclass(frozen=True)
class SourceRules:
    """Rules for reading the sheets of one intake source.

    Rows are filtered on ``date_header``, or on ``fallback_header`` where that date is missing.
    The cohort's intake time comes from ``intake_header``, which may be a different column. If a
    lead has the same intake time in two sources, the lower ``source_no`` takes precedence.
    """

    origin: str
    source_no: int
    sheet: str
    status_header: str
    kept_statuses: tuple[str, ...]
    lead_header: str
    date_header: str
    intake_header: str
    output_headers: tuple[str, ...]
    fallback_header: str | None = None
    excluded_leads: tuple[str, ...] = ()

    @property
    def required_headers(self) -> list[str]:
        """The required sheet columns, in validation order."""
        headers = (
            self.status_header,
            self.date_header,
            self.lead_header,
            self.fallback_header,
            self.intake_header,
            *self.output_headers,
        )
        return [header for header in headers if header is not None]

    def validate(self) -> None:
        """Raise :class:`SettingsError` if a required field is missing or empty."""
        optional = ("fallback_header", "excluded_leads")
        missing = [
            name
            for name, value in vars(self).items()
            if name not in optional and value in (None, "", (), [])
        ]
        if missing:
            raise SettingsError(
                f"intake source {self.origin!r} lacks {', '.join(missing)}"
            )


@dataclass(frozen=True)
class BusinessRules:
    """Stage classification rules and the card fields used by the reports.

    Stage names, loss reasons and field names are compared ignoring case, accents and whitespace.

    Attributes:
        category_stages: The stage names in each category.
        deferred_marker: Substring marking a stage named for a future month, such as "ENERO 2027".
        no_capacity_reasons: Loss reasons indicating that the applicant never qualified. These
            losses do not count against the advisor.
        target_gross_rate: The share of assigned leads that an advisor is expected to win.
        extra_fields: Additional card fields to include in the history, as ``{column: field name}``.
        extra_money_columns: The columns of ``extra_fields`` that hold monetary amounts.
        inline_journeys: Whether published tables store each lead's full route and funnel changes as
            single values. Disable it if a lead's text can exceed Spark's 2 GB limit: the columns
            are then null, but the part tables, which are always written, still hold the full data.
    """

    category_stages: Mapping[str, tuple[str, ...]] = field(
        default_factory=CATEGORY_STAGES.copy
    )
    deferred_marker: str = "20"
    no_capacity_reasons: tuple[str, ...] = (
        "sin capacidad",
        "ley 97",
        "sin nomina/no vigente",
    )
    target_gross_rate: float = 0.20
    status_field: str = "ESTATUS DE NEGOCIO"
    ruling_field: str = "FECHA DICTAMEN"
    amount_field: str = "MONTO OTORGADO"
    loss_reason_field: str = "MOTIVO LEAD PERDIDO"
    extra_fields: Mapping[str, str] = field(default_factory=dict)
    extra_money_columns: tuple[str, ...] = ()
    inline_journeys: bool = True

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.category_stages) - set(CATEGORIES)):
            raise SettingsError(f"unknown categories: {', '.join(unknown)}")
        if unknown := sorted(set(self.extra_money_columns) - set(self.extra_fields)):
            raise SettingsError(
                f"money columns that are not extra fields: {', '.join(unknown)}"
            )


DEFAULT_RULES = BusinessRules()
