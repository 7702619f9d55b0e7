"""Tests for reports built from saved workbooks."""

import json
from decimal import Decimal

import pytest

from funnelscope.operators import mentions
from funnelscope.operators.roster import Roster
from funnelscope.operators.selection import TAGGED_LEADS_QUERY
from funnelscope.plans import package, saved
from funnelscope.plans.model import CrmModel, PeriodModel
from funnelscope.sources.audit_files import AuditFiles
from funnelscope.sources.saved_audits import read_audits
from funnelscope.sources.store import Dataset
from tests.support import (
    OLGA,
    PERIOD,
    RENE,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    make_intake_rows,
    sheet,
    table,
    warehouse,
)

FOLDER = "north/2026-06-30/todos_"
OLD_HEADER = [
    "LEAD_ID",
    "ETAPA_ANTERIOR",
    "ETAPA_NUEVA",
    "FECHA",
    "ETIQUETAS",
    "ESTATUS DE NEGOCIO",
]


def _make_saved_sheet(file_id, file_name, sheet_name, *rows, folder=FOLDER):
    return sheet(
        file_id, "", *rows, folder=folder, file_name=file_name, sheet=sheet_name
    )


@pytest.fixture(autouse=True)
def portfolios_are_counted_by_their_write(spark, monkeypatch):
    """Fail if a job calls ``count()`` on a portfolio instead of counting rows during the write."""
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count

    def guarded_count(df):
        assert not {"advisor", "category"} <= set(df.columns)
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", guarded_count)


def test_packages_are_consolidated_from_their_own_files(spark, tmp_path):
    olga_file, rene_file, lock_file = (
        f"{prefix}todos_reporte_individual_{slug}.xlsx"
        for prefix, slug in (("", "o"), ("", "rene_nunez"), ("~$", "o"))
    )
    header = [
        "LEAD",
        "ETAPA ACTUAL",
        "MONTO OTORGADO",
        "MOTIVO LEAD PERDIDO",
        "GANADO",
        "FECHA OTORGADO",
    ]
    won_row = [1, "Otorgado", "$10", None, "FALSE", "30/6/2026 9:00"]
    rows = [
        *_make_saved_sheet(
            1, olga_file, "Resumen", ["Reporte"], ["Asesor", f" {OLGA} "]
        ),
        *_make_saved_sheet(
            1,
            olga_file,
            "Estado actual",
            header,
            won_row,
            won_row,
            [2, "Lead perdido", 5, "Ley 97"],
        ),
        *_make_saved_sheet(
            2,
            rene_file,
            "Estado actual",
            ["ETAPA_ACTUAL", "LEAD_ID"],
            ["Llamar", 1],
            [],
        ),
        *_make_saved_sheet(3, lock_file, "Estado actual", header, won_row),
        *_make_saved_sheet(
            4, "todos_reporte_individual_x.xlsx", "Resumen", ["Reporte"]
        ),
        *_make_saved_sheet(
            5, olga_file, "Estado actual", header, won_row, folder="south/todos_"
        ),
    ]
    version = saved.consolidate_packages(
        table(spark, "saved_sheets", rows), Dataset(spark, tmp_path), folders=[FOLDER]
    )
    ranking_df = version.read(package.EFFECTIVENESS)
    assert index_by_key(
        ranking_df, "advisor", "won", "closable", "assigned", "won_amount"
    ) == {
        OLGA: (2, 2, 3, Decimal(20)),
        "Rene Nunez": (0, 0, 2, Decimal(0)),
        "TOTAL": (2, 2, 5, Decimal(20)),
    }
    assert ranking_df.first().title.endswith("corte 30/06/2026")
    assert index_by_key(version.read(package.DAILY_SALES), "place", "sales") == {
        1: 1,
        2: 1,
        3: 2,
    }
    assert version.read(package.DETAIL).where("won").isEmpty()
    assert set(index_by_key(version.read("skipped_files"))) == {4}
    assert index_by_key(
        version.read("warnings/shared_leads"), "lead_id", "advisors"
    ) == {1: 2}


@pytest.mark.parametrize("direct_names", [0, 64])
def test_builds_advisor_reports_from_saved_histories(
    spark, tmp_path, monkeypatch, direct_names
):
    monkeypatch.setattr(mentions, "MAX_DIRECT_NAMES", direct_names)
    rows = [
        *_make_saved_sheet(
            1,
            "historial.xlsx",
            "HISTORIAL",
            [*OLD_HEADER, "FECHA DICTAMEN"],
            [7, "Nuevo", "Otorgado", "2/6/2026", None, "first"],
            [7, None, "Nuevo", "1/6/2026", "olga paz", "second"],
            [7, "Otorgado", "Oferta", "sin fecha", "Rene Nunez"],
            [8, None, "Nuevo", "1/6/2026", f"{OLGA}, {RENE}"],
            [9, None, "Nuevo", None, OLGA],
            [None, None, "Nuevo", "1/6/2026", OLGA],
        ),
        *_make_saved_sheet(
            2,
            "viejo.xlsx",
            "HISTORIAL",
            OLD_HEADER,
            [7, None, "Nuevo", "1/6/2026", OLGA],
        ),
    ]
    source = warehouse(
        spark,
        tmp_path,
        sheet_rows=make_intake_rows(8),
        crm_leads=[make_lead_snapshot(8, OLGA, RENE, user=1)],
    )
    audit = AuditFiles(Dataset(spark, tmp_path / "audit").draft())
    audit.write(CrmModel(source).tagged(PeriodModel(CrmModel(source), PERIOD).screened))

    target = Dataset(spark, tmp_path / "reports")
    sheets_df = table(spark, "saved_sheets", rows)
    roster = Roster([OLGA, RENE, "NADIE"])
    state_df = saved.publish_history_reports(
        sheets_df, roster, target, local_datetime("07-01"), audit
    )
    columns = (
        "advisor",
        "lead_id",
        "movements",
        "category",
        "tags_text",
        "business_status",
    )
    assert index_by_key(state_df.select(*columns), keys=2) == {
        (OLGA, 7): (2, "GANADOS", "Rene Nunez", "first"),
        (RENE, 7): (2, "GANADOS", "Rene Nunez", "first"),
        (OLGA, 8): (1, "SIN CAPACIDAD", f"{OLGA}, {RENE}", None),
    }
    rejected_df = target.require().read("rejected_files")
    assert index_by_key(rejected_df, "file_id", "missing") == {2: ["ruling_date"]}


def _make_audit_row(audit_id, body, folder=FOLDER):
    body_json = body if isinstance(body, str) else json.dumps(body, indent=1)
    return {
        "audit_id": audit_id,
        "folder": folder,
        "saved_at": local_datetime("07-01"),
        "body": body_json,
    }


def test_warnings_and_sales_are_computed_per_package(spark, tmp_path):
    north_folder, south_folder = (
        f"{office}/2026-06-30/INDIVIDUALES/p_" for office in ("north", "south")
    )
    header = ["LEAD", "ETAPA ACTUAL", "FECHA OTORGADO"]
    file_name = "p_reporte_individual_ana.xlsx"
    sale_rows = [
        [lead_id, "Llamar", "30/6/2026"] for lead_id in (None, "sin lead", 7, 7)
    ]
    rows = [
        *_make_saved_sheet(
            1, file_name, "Estado actual", header, *sale_rows, folder=north_folder
        ),
        *_make_saved_sheet(
            2,
            file_name,
            "Estado actual",
            header,
            [7, "Llamar", "1/7/2026"],
            folder=south_folder,
        ),
    ]
    sheets_df = table(spark, "saved_sheets", rows)
    version = saved.consolidate_packages(
        sheets_df, Dataset(spark, tmp_path / "general")
    )
    warnings_df = version.read("warnings/unclassified_stages")
    assert index_by_key(warnings_df, "folder", "leads") == {
        north_folder: 3,
        south_folder: 1,
    }

    version = saved.list_package_sales(sheets_df, Dataset(spark, tmp_path / "sales"))
    sales = index_by_key(version.read(package.DAILY_SALES), "place", "lead_id", "sales")
    assert sales == {1: (7, 1), 2: (7, 1), 3: (None, 0), 4: (None, 1), 5: (None, 3)}


def test_read_audits_keeps_last_entries_of_latest_audit(spark):
    tags = [
        {"asesor": OLGA},
        None,
        {"asesor": OLGA, "fecha_etiqueta": "2026-06-01T09:00:00"},
    ]
    owners = [("7", OLGA), (7, RENE), (7, ""), (8.5, OLGA), ("-9", OLGA), (2**64, OLGA)]
    body = {
        "varias_asesores": [
            {"lead": lead_id, "asignado": owner} for lead_id, owner in owners
        ],
        "etiquetas_asesores": [
            {"lead": 7, "asesores": [{"asesor": RENE}]},
            {"lead": 7, "buzon": "Olga", "asesores": tags},
        ],
        "dictamen_posterior_al_corte": {"leads": [{"lead": 5}, None, {"lead": "5"}]},
    }
    # The last audit's JSON is intentionally truncated.
    audits = [
        _make_audit_row(1, {}),
        _make_audit_row(2, body),
        _make_audit_row(3, body, "south"),
        _make_audit_row(4, "{", "south"),
    ]
    assert index_by_key(read_audits(table(spark, "saved_audits", audits)), keys=2) == {
        (FOLDER, "owner"): (7, RENE, None, None),
        (FOLDER, "tag"): (7, OLGA, local_datetime("06-01 09:00"), "Olga"),
        (FOLDER, "dropped"): (5, "", None, None),
    }


def test_rebuild_packages_assigns_leads_to_audited_owners(spark, tmp_path):
    rows = _make_saved_sheet(
        1,
        "historial.xlsx",
        "HISTORIAL",
        [*OLD_HEADER, "FECHA DICTAMEN"],
        [7, None, "Nuevo", "1/6/2026"],
        [7, "Nuevo", "Otorgado", "30/6/2026", f"{OLGA}, {RENE}"],
        [8, None, "Oferta", "1/6/2026", f"{OLGA}, {RENE.lower()}"],
        [9, None, "Oferta", None, OLGA],
    )
    audit = _make_audit_row(
        1, {"varias_asesores": [{"lead": 7, "asignado": "olga  paz"}]}
    )
    input_dfs = table(spark, "saved_sheets", rows), table(
        spark, "saved_audits", [audit]
    )
    version = saved.rebuild_packages(
        *(
            *input_dfs,
            Roster([OLGA, RENE]),
            TAGGED_LEADS_QUERY,
            Dataset(spark, tmp_path),
        ),
        as_of=local_datetime("07-01"),
        day=local_datetime("06-30").date(),
    )
    assert index_by_key(version.read(saved.SELECTION_SUMMARY).drop("file_id")) == {
        OLGA: (0, 3, 1, 2, 2, 0.5, 0.5),
        RENE: (1, 0, 0, 0, 0, 0, 0),
    }
    assert index_by_key(version.read(package.ADVISOR_STATE), "lead_id", "advisor") == {
        7: OLGA,
        8: OLGA,
    }
    assert index_by_key(version.read(package.DAILY_SALES), "advisor", "lead_id") == {
        OLGA: 7,
        "TOTAL": None,
    }
