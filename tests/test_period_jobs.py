"""End-to-end tests for the cohort, history and report jobs on a period with nine leads."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from funnelscope.cli import main
from funnelscope.operators import history as history_operators
from funnelscope.plans import package
from funnelscope.plans.history import stage_history
from funnelscope.plans.outputs import Outputs
from funnelscope.plans.period import PeriodRun, check_counts, rebuild_reports
from funnelscope.plans.reports import CUTOFF, ReportSettings, stage_reports
from funnelscope.queries.jobs import run_period_restartable
from funnelscope.sources.store import (
    NoPublishedVersionError,
    PublishValidationError,
    InvalidTableError,
)
from funnelscope.sources.warehouse import Warehouse
from tests.support import (
    ANA,
    AS_OF,
    LATER,
    LOST,
    NEW,
    OFFER,
    OLGA,
    PERIOD,
    RENE,
    WON,
    index_by_key,
    make_lead_snapshot,
    override_row_limits,
    make_intake_rows,
    stage_change_event,
    tagged,
    warehouse,
)

TABLES = {
    "sheet_rows": make_intake_rows(*range(11, 20)),
    "crm_leads": [
        make_lead_snapshot(11, ANA, amount="100"),
        make_lead_snapshot(12, ANA),
        make_lead_snapshot(13, ANA, amount="7", reason="Tasa"),
        make_lead_snapshot(14, ANA, stage=LATER, status="Otro | préstamo"),
        make_lead_snapshot(15, OLGA, RENE, user=1, status="Traspaso"),
        make_lead_snapshot(16, OLGA, RENE, stage=OFFER),
        make_lead_snapshot(17, ANA, ruling="30/09/2026"),
        make_lead_snapshot(18, status=None),
        make_lead_snapshot(99, ANA),
    ],
    "crm_events": [
        stage_change_event(11, "09-10", NEW, WON),
        stage_change_event(11, "09-11", WON, OFFER),
        stage_change_event(11, "09-29", OFFER, WON),
        stage_change_event(12, "09-30", NEW, WON),
        stage_change_event(13, "09-29 10:00", NEW, WON),
        stage_change_event(13, "09-29 11:00", WON, LOST),
        tagged(15, "09-03 10:05", RENE),
        tagged(15, "10-01", OLGA),
    ],
}
STATUSES = ["Préstamo", "Traspaso"]
SETTINGS = ReportSettings("todos_", STATUSES, "prueba", as_of=AS_OF)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a run that was stopped before publishing its history and then resumed."""
    base_dir = tmp_path_factory.mktemp("period")
    outputs = Outputs(spark, base_dir / "out")
    run = PeriodRun(
        warehouse(spark, base_dir, **TABLES), outputs, PERIOD, SETTINGS, "september"
    )
    run.attempt(stop_before_publishing="history")
    assert index_by_key(run.status(), "job", "row_count") == {
        "cohort": 9,
        "history": 0,
        "reports": 0,
    }
    run.attempt()
    return run


@pytest.fixture(scope="module")
def live(run):
    return run.outputs.package(PERIOD.end, "todos_").require()


def test_resume_reuses_published_versions(run):
    run.attempt()
    counts = index_by_key(run.status(), "job", "row_count", "leads")
    assert counts == {"cohort": (9, 9), "history": (13, 7), "reports": (7, 6)}
    assert (
        run.outputs.cohort.require().number == run.outputs.history.require().number == 1
    )


def test_check_counts_raises_on_mismatch(run):
    with pytest.raises(InvalidTableError):
        check_counts(run.outputs.history.require(), "history", {"rows": 13, "leads": 8})


def test_audit_digest_is_written_in_order(run):
    files = sorted(
        Path(run.outputs.history.require().path("audit/digest").uri).glob("part-*")
    )
    assert "".join(file.read_text(encoding="utf-8") for file in files).splitlines() == [
        "varias_asesores (2):",
        f"15: {RENE} (03/09/2026 10:05), {OLGA} (01/10/2026 00:00)"
        f" -> asignado a {OLGA} (por buzón) | buzón: Olga",
        f"16: {RENE} (sin fecha), {OLGA} (sin fecha) -> empate: cuenta para todos",
        "dictamen_posterior (1):",
        "17: FECHA DICTAMEN 30/09/2026",
        "dictamen_sin_estatus (1):",
        "18",
        "sin_fecha_dictamen (0):",
        "sin_estatus (1):",
        "18",
        "sin_asesor (1):",
        "18",
        "no_encontrados (1):",
        "19",
    ]


def test_general_report_has_expected_ranking_amounts_and_daily_sales(live):
    ranking_df = live.read(package.EFFECTIVENESS)
    assert index_by_key(
        ranking_df, "advisor", "place", "won", "closable", "assigned", "on_target"
    ) == {
        ANA: (1, 2, 3, 4, True),
        OLGA: (2, 0, 1, 2, False),
        RENE: (3, 0, 1, 1, False),
        "TOTAL": (None, 2, 5, 7, None),
    }
    assert "— PRUEBA — corte 29/09/2026" in ranking_df.first().title
    amounts = index_by_key(
        live.read(package.AMOUNTS), "advisor", "total_amount", "average_amount"
    )
    assert (amounts[ANA], amounts[OLGA]) == ((Decimal(100), 50.0), (0, 0.0))
    sales = index_by_key(
        live.read(package.DAILY_SALES), "place", "advisor", "lead_id", "amount"
    )
    assert sales == {1: (ANA, 13, Decimal(7)), 2: ("TOTAL", None, Decimal(7))}


def test_advisor_tables_have_one_partition_per_advisor_with_leads(live):
    for table_name in (
        package.ADVISOR_SUMMARY,
        package.ADVISOR_STATE,
        package.ADVISOR_TIMELINE,
    ):
        slugs = [
            entry.partition("=")[2]
            for entry in live.path(table_name).names()
            if "=" in entry
        ]
        assert slugs == ["ana_sol", "olga_paz", "rene_nunez"]
    state_df = live.read(package.ADVISOR_STATE).where("advisor_slug = 'ana_sol'")
    assert index_by_key(state_df, "place", "lead_id") == {1: 11, 2: 12, 3: 13, 4: 14}
    timeline_df = live.read(package.ADVISOR_TIMELINE).where("lead_id = 11")
    assert index_by_key(timeline_df, "step", "days_in_stage") == {
        1: 8.67,
        2: 1.0,
        3: 18.0,
        4: 11.0,
    }


def test_warning_tables_list_data_quality_issues(live):
    assert index_by_key(live.read("warnings/without_history")) == {19: "DESK"}
    assert index_by_key(live.read("warnings/shared_leads")) == {16: 2}
    assert index_by_key(live.read("warnings/unclassified_stages")) == {"Nuevo": 1}
    assert index_by_key(live.read("warnings/unlisted_statuses")) == {"Otro": 1}


def test_cutoff_package_excludes_later_events_and_has_complete_routes(run, monkeypatch):
    monkeypatch.setattr(history_operators, "MOVEMENTS_PER_PART", 3)
    settings = ReportSettings("corte_", STATUSES, mode=CUTOFF)
    with override_row_limits(run.warehouse.spark, 2):
        staged_history = stage_history(run.warehouse, run.outputs, details=False)
        version = stage_reports(
            run.warehouse, run.outputs, settings, staged_history
        ).version
    counts = index_by_key(
        version.read(package.EFFECTIVENESS), "advisor", "won", "assigned"
    )
    assert counts == {ANA: (1, 4), OLGA: (0, 1), RENE: (0, 2), "TOTAL": (1, 7)}
    assert version.read(package.ADVISOR_TIMELINE).where("lead_id = 12").count() == 1
    parts = index_by_key(
        version.read(package.ROUTE_PARTS).where("lead_id = 11"), "part_no", "route"
    )
    assert parts == {
        1: "(sin etapa previa) → VENTAS: Nuevo (01/09/2026 08:00)"
        " → VENTAS: Otorgado (10/09/2026 00:00) → VENTAS: Oferta (11/09/2026 00:00)",
        2: "VENTAS: Otorgado (29/09/2026 00:00)",
    }
    for table_name in (package.ADVISOR_STATE, package.DETAIL):
        assert (
            version.read(table_name).where("lead_id = 11").first().route
            == f"{parts[1]} → {parts[2]}"
        )


def test_routes_cover_only_reported_leads_and_inlining_can_be_disabled(run):
    rules = replace(run.warehouse.rules, inline_journeys=False)
    source = Warehouse(run.warehouse.spark, run.warehouse.folder.uri, rules)
    version = stage_reports(
        source, run.outputs, ReportSettings("uno_", ["Traspaso"])
    ).version
    assert index_by_key(version.read(package.ROUTE_PARTS), "lead_id", "movements") == {
        15: 1
    }
    assert index_by_key(version.read(package.DETAIL), "lead_id", "route") == {15: None}


def test_cutoff_report_falls_back_to_current_owners_without_tag_dates(
    spark, run, tmp_path, caplog
):
    copytree(
        run.outputs.folder.uri,
        tmp_path / "out",
        ignore=ignore_patterns("tag_dates", "reports"),
    )
    selection_sql = "SELECT * FROM df WHERE tags_text LIKE $1 AND lead_id IN (12, 15)"
    settings = ReportSettings("corte_", STATUSES, mode=CUTOFF, selection=selection_sql)
    version = stage_reports(
        run.warehouse, Outputs(spark, tmp_path / "out"), settings
    ).version
    assert index_by_key(version.read(package.DETAIL), "lead_id", "advisor") == {
        12: ANA,
        15: OLGA,
    }
    assert "no tag dates" in caplog.text


def test_rerun_replaces_own_package_or_withdraws_advisor_tables_when_empty(
    run, live, caplog
):
    def run_reports_cli(status):
        path_args = [
            "--data",
            run.warehouse.folder.uri,
            "--out",
            run.outputs.folder.uri,
        ]
        return main(["reports", *path_args, "--prefix", " _solo ", "--status", status])

    assert [run_reports_cli("prestamo"), run_reports_cli("traspaso")] == [0, 0]
    rerun = run.outputs.packages(PERIOD.end)["_solo"]
    assert index_by_key(rerun.read(package.ADVISOR_STATE), "advisor", "lead_id") == {
        OLGA: 15
    }

    assert run_reports_cli("ninguno") == 1 and "no advisor has leads" in caplog.text
    packages = run.outputs.packages(PERIOD.end)
    assert (packages["_solo"].run_id, packages["todos_"].run_id) == (
        rerun.run_id,
        live.run_id,
    )
    assert index_by_key(rerun.read(package.DETAIL), "advisor", "lead_id") == {OLGA: 15}
    with pytest.raises(NoPublishedVersionError, match="withdrawn"):
        rerun.read(package.ADVISOR_STATE)
    assert rerun.path(package.ADVISORS).uri in rerun.dataset.obsolete_folders()


def test_invalid_history_does_not_replace_published_version(spark, run, tmp_path):
    aliases = [{"alias_no": 1, "funnel_alias": "GONE", "pipeline_id": 404}]
    invalid_warehouse = warehouse(spark, tmp_path, advisors=[], funnel_aliases=aliases)
    previous_run_id = run.outputs.history.require().run_id
    with pytest.raises(PublishValidationError, match="GONE.*roster.*movement"):
        stage_history(invalid_warehouse, run.outputs).publish()
    assert run.outputs.history.require().run_id == previous_run_id


def test_reports_from_invalid_history_are_readable_but_not_published(
    spark, run, live, tmp_path
):
    aliases = [{"alias_no": 1, "funnel_alias": "GONE", "pipeline_id": 404}]
    invalid_warehouse = warehouse(spark, tmp_path, funnel_aliases=aliases, **TABLES)
    staged = rebuild_reports(invalid_warehouse, run.outputs, SETTINGS, details=False)
    assert staged.objections and staged.version.read(package.DETAIL).count() == 7
    assert live.dataset.require().run_id == live.run_id
    assert not live.is_withdrawn(package.ADVISORS)


def test_cli_reports_missing_input_and_invalid_date_range(run, tmp_path, caplog):
    path_args = ["--data", run.warehouse.folder.uri, "--out", str(tmp_path)]
    assert main(["history", *path_args]) == 1
    assert (
        main(["cohort", *path_args, "--from", "29/09/2026", "--to", "01/09/2026"]) == 1
    )
    assert "nothing has been published" in caplog.text
    assert "before it starts" in caplog.text
