"""Tests for attributing leads to advisors, both live and as of a cutoff."""

import logging

import pytest

from funnelscope.functions.times import timestamp_literal
from funnelscope.operators import attribution, audit, mentions, quality
from funnelscope.operators.roster import Roster
from funnelscope.operators.selection import TAGGED_LEADS_QUERY, select_per_advisor
from funnelscope.plans.model import CrmModel, PeriodModel
from funnelscope.session import materialize
from funnelscope.settings import SettingsError
from tests.support import (
    ANA,
    AS_OF,
    JULIANA,
    NEW,
    OFFER,
    OLGA,
    PERIOD,
    RENE,
    WON,
    assert_same_rows,
    local_datetime,
    index_by_key,
    make_lead_snapshot,
    override_row_limits,
    stage_change_event,
    plan_text,
    tagged,
    warehouse,
)

OLGAS_MAILBOX = 1
SHARED_MAILBOX = 2
BLANK_MAILBOX = 3

# Lead id -> (mailbox user id, {tag on the lead snapshot: date it was last added}).
LEADS = {
    1: (OLGAS_MAILBOX, {OLGA: "09-03", RENE: "09-09"}),
    2: (SHARED_MAILBOX, {ANA: "09-09", JULIANA: "09-03"}),
    3: (BLANK_MAILBOX, {OLGA: None, RENE: "09-09"}),
    4: (None, {OLGA: None, RENE: None}),
    5: (None, {OLGA: "09-09", RENE: "09-09", ANA: "09-03"}),
    6: (OLGAS_MAILBOX, {RENE: "09-03", OLGA: "09-30"}),
    7: (None, {RENE: "09-30"}),
    8: (None, {JULIANA: "09-03"}),
    9: (None, {"rene  nunez": "09-03", "Olga Paz": "09-02"}),
}


@pytest.fixture(scope="module")
def crm(spark, tmp_path_factory):
    snapshots = [
        make_lead_snapshot(lead, *tags, user=user)
        for lead, (user, tags) in LEADS.items()
    ]
    events = [
        tagged(lead, day, tag)
        for lead, (_, tags) in LEADS.items()
        for tag, day in tags.items()
        if day
    ]
    events += [
        tagged(7, "09-02", RENE),
        stage_change_event(7, "09-05", NEW, OFFER),
        tagged(7, "09-05", OLGA, "promo", ANA),
        tagged(7, "09-06", "promo"),
        stage_change_event(7, "09-07", OFFER, WON),
    ]
    folder = tmp_path_factory.mktemp("attribution")
    return CrmModel(
        warehouse(spark, folder, crm_leads=snapshots, crm_events=events * 2), AS_OF
    )


@pytest.fixture(scope="module")
def leads(crm):
    return materialize(crm.tagged(), "leads")


def _advisors_by_lead(portfolio_df):
    advisors = {}
    for lead, advisor in portfolio_df.select("lead_id", "advisor").collect():
        advisors.setdefault(lead, set()).add(advisor)
    return advisors


def test_mailbox_takes_precedence_over_latest_tag_and_ties_keep_all_candidates(leads):
    assert index_by_key(
        attribution.with_owners(leads), "lead_id", "criterion", "owners"
    ) == {
        1: ("buzón", [OLGA]),
        2: ("etiqueta más reciente", [ANA]),
        3: ("etiqueta más reciente", [RENE]),
        4: ("empate", [RENE, OLGA]),
        5: ("empate", [ANA, RENE, OLGA]),
        6: ("buzón", [OLGA]),
        7: ("único", [RENE]),
        8: ("único", [JULIANA]),
        9: ("etiqueta más reciente", [RENE]),
    }


def test_tag_reapplied_after_cutoff_is_treated_as_absent(leads):
    owners = index_by_key(
        attribution.with_owners(leads, timestamp_literal(PERIOD.cutoff)),
        "lead_id",
        "owners",
    )
    assert (owners[6], owners[7]) == ([RENE], [])


def test_live_and_cutoff_portfolios(crm, leads):
    model = PeriodModel(crm, PERIOD)
    common = {1: {OLGA}, 2: {ANA}, 3: {RENE}, 4: {OLGA, RENE}, 5: {ANA, OLGA, RENE}}
    live_df = model.attribute(leads)
    cutoff_df = model.attribute(leads, PERIOD.cutoff)
    assert _advisors_by_lead(live_df) == common | {
        6: {OLGA},
        7: {RENE},
        8: {ANA, JULIANA},
    }
    assert _advisors_by_lead(cutoff_df) == common | {6: {RENE}, 8: {JULIANA}}
    shared_df = quality.find_shared_leads(live_df, crm.warehouse.roster)
    assert index_by_key(shared_df, "lead_id", "cause") == {
        4: "tie",
        5: "tie",
        8: "nested_name",
    }


@pytest.mark.parametrize("max_rows", [2, 1_000])
def test_distinct_tag_lookup_equals_per_row_matching(spark, crm, monkeypatch, max_rows):
    def build_match_dfs():
        pairs_df = attribution.candidate_pairs(crm.cards, crm.warehouse.roster)
        roster = crm.warehouse.roster
        cohort_df = crm.cards.selectExpr("lead_id", "'IA' AS origin")
        matches_df = mentions.with_text_matches(
            crm.cards, roster, by=roster.spelled_in("tags_text")
        )
        return [
            crm.tagged().select("lead_id", "tag_dates"),
            pairs_df.select("lead_id", "advisor"),
            matches_df.select("lead_id", "by"),
            quality.compare_tag_rules(crm.cards, roster),
            audit.build_review_list(
                audit.screen_cohort(cohort_df, crm.cards, PERIOD.end), roster
            ),
            attribution.attribute_movements(crm.journeys(), roster),
        ]

    direct_dfs = build_match_dfs()
    monkeypatch.setattr(mentions, "MAX_DIRECT_NAMES", 3)
    with override_row_limits(spark, max_rows):
        lookup_dfs = build_match_dfs()
    for actual_df, expected_df in zip(lookup_dfs, direct_dfs):
        assert OLGA in plan_text(expected_df) and OLGA not in plan_text(actual_df)
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_compare_tag_rules_reports_mismatches(crm):
    assert index_by_key(
        quality.compare_tag_rules(crm.cards, crm.warehouse.roster), keys=2
    ) == {
        (8, ANA): (False, True, True),
        (9, RENE): (True, False, False),
        (9, OLGA): (True, False, True),
    }


@pytest.mark.parametrize("max_rows", [1, 1_000])
def test_movement_is_attributed_to_latest_advisor_tag_as_of_event_time(
    spark, crm, max_rows
):
    with override_row_limits(spark, max_rows):
        attributed_df = attribution.attribute_movements(
            crm.journeys(), crm.warehouse.roster
        )
    assert index_by_key(
        attributed_df.where("lead_id = 7"), "step", "advisor", "tagged_ts"
    ) == {
        1: (None, None),
        2: (ANA, local_datetime("09-05")),
        3: (ANA, local_datetime("09-05")),
    }


class TestSelectionStatements:
    # The second name simulates a SQL injection attempt.
    ROSTER = Roster(["O'NEIL", "x' OR '1'='1", "PAZ"])

    @pytest.fixture
    def history(self, spark):
        rows = [(1, None), (1, "O'NEIL"), (2, "PAZ, O'NEIL"), (3, "paz $1")]
        tags_df = spark.createDataFrame(rows, "lead_id long, tags_text string")
        return tags_df.selectExpr("*", "'a' prev_stage", "'b' stage", "now() event_ts")

    @pytest.mark.parametrize(
        ("statement", "runs_per_advisor"),
        [
            (
                "SELECT * FROM df SEMI JOIN (FROM df) t USING (lead_id) WHERE {match}",
                False,
            ),
            (
                "SELECT * FROM df WHERE tags_text IN (SELECT tags_text FROM df WHERE {match});",
                False,
            ),
            (
                "SELECT * FROM df o"
                " WHERE EXISTS (SELECT 1 FROM df WHERE ETIQUETAS = o.tags_text AND {match})",
                False,
            ),
            (
                "SELECT * FROM df o WHERE EXISTS (SELECT 1 FROM df"
                " WHERE ETIQUETAS = o.tags_text AND lead_id = o.lead_id AND {match})",
                True,
            ),
        ],
    )
    def test_advisor_names_are_bound_as_parameters(
        self, history, statement, runs_per_advisor, caplog
    ):
        statement = statement.format(
            match="tags_text LIKE $1 AND '$1' = '$' || '1' /* ' */"
        )
        with caplog.at_level(logging.INFO, "funnelscope"):
            selected_df = select_per_advisor(history, self.ROSTER, statement)
        expected = [("O'NEIL", 1), ("O'NEIL", 2), ("PAZ", 2)]
        assert_same_rows(selected_df.select("advisor", "lead_id").collect(), expected)
        assert ("once per advisor" in caplog.text) == runs_per_advisor

    def test_default_query_scans_history_twice_regardless_of_roster_size(
        self, history, capsys
    ):
        roster = Roster(
            [*self.ROSTER.advisors, *(f"NAME {number}" for number in range(30))]
        )
        selected_df = select_per_advisor(
            materialize(history, "history"), roster, TAGGED_LEADS_QUERY
        )
        selected_df.explain()
        assert capsys.readouterr().out.count("FileScan") == 2
        expected = [("O'NEIL", 1), ("O'NEIL", 1), ("O'NEIL", 2), ("PAZ", 2)]
        assert_same_rows(selected_df.select("advisor", "lead_id").collect(), expected)

    def test_saved_column_names_are_mapped_to_canonical_names(self, history):
        statement = """SELECT LEAD_ID, ETAPA_ANTERIOR, ETAPA_NUEVA, FECHA FROM df
            WHERE "ETIQUETAS" LIKE $1 AND LEAD_ID = 1"""
        selected_df = select_per_advisor(history, self.ROSTER, statement)
        assert index_by_key(selected_df, "advisor", "lead_id", "stage") == {
            "O'NEIL": (1, "b")
        }

    def test_predicate_appended_to_default_query_is_applied(self, history):
        statement = f"{TAGGED_LEADS_QUERY} AND (tags_text IS NULL)"
        selected_df = select_per_advisor(history, self.ROSTER, statement)
        assert index_by_key(selected_df, "advisor", "lead_id") == {"O'NEIL": 1}

    def test_empty_roster_returns_no_rows(self, history):
        statement = "SELECT * FROM df WHERE stage LIKE :pattern"
        assert select_per_advisor(history, Roster([]), statement).isEmpty()

    @pytest.mark.parametrize(
        "statement", ["SELECT lead_id FROM df", "SELEKT", "DROP TABLE df"]
    )
    def test_invalid_statements_are_rejected(self, history, statement):
        with pytest.raises(SettingsError):
            select_per_advisor(history, self.ROSTER, statement)
