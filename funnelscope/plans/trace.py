"""Job that explains why each lead is included in or excluded from a period's live report."""

from __future__ import annotations

from collections.abc import Sequence

from funnelscope.operators.trace import trace_leads, summarise_verdicts
from funnelscope.plans.model import PeriodModel
from funnelscope.session import scratch_scope
from funnelscope.sources.store import Dataset, Version

TRACE = "leads"
VERDICT_TOTALS = "verdicts"


@scratch_scope()
def publish_trace(
    model: PeriodModel, statuses: Sequence[str], dataset: Dataset
) -> Version:
    """Publish each lead's verdict, and the total leads, wins and amount per verdict."""
    crm = model.crm
    warehouse = model.warehouse
    period = model.period
    draft = dataset.draft()
    crm_leads = crm.journeys(crm.tagged()).summary()
    traced = trace_leads(
        model.intake_rows,
        crm_leads,
        warehouse.roster,
        statuses,
        period.end,
        warehouse.rules,
    )
    totals = summarise_verdicts(draft.write(TRACE, traced))
    draft.write(VERDICT_TOTALS, totals.coalesce(1).sortWithinPartitions("verdict_no"))
    metadata = {
        "period_start": period.start,
        "period_end": period.end,
        "statuses": list(statuses),
    }
    return draft.publish(TRACE, **metadata)
