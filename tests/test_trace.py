"""Tests that the trace labels every lead with the first rule that excludes it, if any."""

from decimal import Decimal

from funnelscope.cli import main
from funnelscope.operators.trace import VERDICTS
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.trace import TRACE, VERDICT_TOTALS
from tests.support import (
    ANA,
    DESK_HEADER,
    OLGA,
    RENE,
    WON,
    index_by_key,
    make_lead_snapshot,
    make_intake_rows,
    sheet,
    warehouse,
)


def test_each_rule_excludes_expected_leads_and_unreported_wins_are_summed(
    spark, tmp_path
):
    rejected_rows = [
        [1, "Nuevo", "2/9/2026"],
        [2, "Baja", "2/9/2026"],
        *([3, status, None] for status in ("Baja", "Nuevo")),
        *([4, "Nuevo", day] for day in (None, "2/8/2026")),
        [18, "Baja", "1/9/2026"],
        ["none", "Nuevo", "2/9/2026"],
    ]
    snapshots = [
        make_lead_snapshot(4, ANA, stage=WON, amount="40"),
        *(
            make_lead_snapshot(lead_id, ANA, stage=WON, amount=amount)
            for lead_id, amount in ((5, "5.50"), (6, None))
        ),
        make_lead_snapshot(12, ANA, stage=WON, amount="12", ruling="30/09/2026"),
        make_lead_snapshot(13, ANA, created=None, amount="13", ruling=None),
        make_lead_snapshot(14, ANA, ruling=None, status=None),
        make_lead_snapshot(15, ANA, status=None),
        make_lead_snapshot(16, "ana sol"),
        make_lead_snapshot(17, RENE, "olga paz", user=1),
        make_lead_snapshot(18, OLGA, RENE, amount="18"),
    ]
    sheet_rows = make_intake_rows(*range(11, 19)) + sheet(
        2, "DESK", DESK_HEADER, *rejected_rows
    )
    source = warehouse(spark, tmp_path, sheet_rows=sheet_rows, crm_leads=snapshots * 2)
    path_args = ["--data", source.folder.uri, "--out", str(tmp_path)]
    assert (
        main(["trace", *path_args, "--from", "2026-09-01", "--to", "2026-09-29"]) == 0
    )

    version = Outputs(spark, tmp_path).dataset("trace").require()
    assert index_by_key(
        version.read(TRACE), "lead_id", "verdict", "origin", "pairs", "amount"
    ) == {
        1: ("intake_lead", None, 0, None),
        2: ("intake_status", None, 0, None),
        3: ("intake_undated", None, 0, None),
        4: ("intake_outside", None, 0, 40),
        5: ("no_intake", None, 0, Decimal("5.50")),
        6: ("no_intake", None, 0, None),
        11: ("no_card", "DESK", 0, None),
        12: ("late_ruling", "DESK", 0, 12),
        13: ("no_movements", "DESK", 0, None),
        14: ("no_ruling", "DESK", 0, None),
        15: ("business_status", "DESK", 0, None),
        16: ("no_advisor", "DESK", 0, None),
        17: ("owner_unmatched", "DESK", 0, None),
        18: ("reported", "DESK", 2, 18),
    }
    totals = index_by_key(
        version.read(VERDICT_TOTALS), "verdict", "leads", "won", "won_amount"
    )
    assert tuple(totals) == VERDICTS
    assert (totals["no_intake"], totals["reported"]) == (
        (2, 2, Decimal("5.50")),
        (1, 0, 0),
    )
