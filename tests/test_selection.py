"""Tests that selection queries match per-advisor execution without extra history scans."""

import logging
import random

import duckdb
import pyarrow as pa
import pytest

from funnelscope.operators import selection
from funnelscope.operators.roster import Roster
from funnelscope.operators.selection import TAGGED_LEADS_QUERY, select_per_advisor
from funnelscope.session import materialize
from tests.support import (
    assert_same_rows,
    override_row_limits,
    operators_above,
    plan_text,
)

ADVISORS = ["ANA", "JULIANA", "O'NEIL"]
COLUMNS = "lead_id, prev_stage, stage, event_ts"
TAGGED_LEADS_SUBQUERY = "(SELECT lead_id FROM df WHERE tags_text LIKE $1)"
WON = "(SELECT lead_id FROM df WHERE stage = 'won)')"
HAS_TAG = "EXISTS (SELECT 1 FROM df WHERE (lead_id = h.lead_id) AND tags_text LIKE $1)"

BATCHABLE_QUERIES = [
    f"SELECT * FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY} ORDER BY event_ts",
    f"SELECT * FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY} AND lead_id IN {WON}",
    f"""SELECT DISTINCT h.* FROM df AS h WHERE stage IN ('new', 'won)') -- OR (
        AND h.lead_id IN{WON}AND "lead_id" IN {TAGGED_LEADS_SUBQUERY} ORDER BY event_ts DESC LIMIT 7""",
    f"SELECT * FROM df WHERE lead_id IN (SELECT max(lead_id) FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY})",
    f"""SELECT {COLUMNS} FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY}
        EXCEPT SELECT {COLUMNS} FROM df WHERE lead_id IN {WON}""",
    f"SELECT * FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY} AND lead_id NOT IN {WON[:-1]} AND lead_id > 0)",
    f"SELECT * FROM df WHERE stage = 'new' OR stage = 'lost' AND lead_id IN {TAGGED_LEADS_SUBQUERY}",
    f"SELECT * FROM df WHERE lead_id NOT IN {TAGGED_LEADS_SUBQUERY}",
    f"SELECT * FROM df h WHERE {HAS_TAG}",
    f"SELECT * FROM df AS h WHERE NOT {HAS_TAG} -- the others' leads",
    f"SELECT * FROM df h WHERE {HAS_TAG.replace(' = ', ' IS NOT DISTINCT FROM ')}",
    "SELECT * FROM df WHERE stage NOT IN (SELECT 'new' FROM df WHERE 'JULIANA' LIKE $1)",
    f"""SELECT * FROM df WHERE lead_id IN {WON}
        AND (stage = 'new' OR NOT (lead_id IN {TAGGED_LEADS_SUBQUERY})) /* newest */ORDER BY event_ts LIMIT 9""",
    f"""SELECT * FROM df WHERE CASE WHEN lead_id IN {TAGGED_LEADS_SUBQUERY} THEN lead_id NOT IN {WON}
        ELSE (stage IN (SELECT prev_stage FROM df WHERE tags_text LIKE $1)) IS NULL END""",
    f"SELECT * FROM df WHERE lead_id NOT IN {TAGGED_LEADS_SUBQUERY} UNION ALL SELECT * FROM df WHERE event_ts < 3",
    f"""SELECT lead_id, min(prev_stage) prev_stage, max(stage) stage, count(*) event_ts FROM df
        WHERE lead_id IN {TAGGED_LEADS_SUBQUERY} OR lead_id IN {WON} GROUP BY lead_id""",
    f"""WITH won AS {WON}
        SELECT * FROM df WHERE lead_id IN {TAGGED_LEADS_SUBQUERY} AND lead_id IN (SELECT * FROM won)""",
    f"WITH mine AS {TAGGED_LEADS_SUBQUERY} SELECT * FROM df WHERE lead_id NOT IN (SELECT * FROM mine)",
]
PER_ADVISOR_QUERIES = [
    f"SELECT * FROM df h WHERE {HAS_TAG[:-1]} AND event_ts <= h.event_ts)",
    f"SELECT * FROM df WHERE 1 + lead_id IN {TAGGED_LEADS_SUBQUERY}",
    """SELECT * FROM df WHERE EXISTS
        (SELECT 1 FROM df WHERE df.stage = 'lost' AND tags_text LIKE $1)""",
]


@pytest.fixture(scope="module")
def rows():
    """Return a skewed history: lead 0 has a third of the rows; one tagged row has a null lead ID."""
    rng = random.Random(3)
    stages = ["new", "new", "lost", "lost", "won)", None]
    return pa.table(
        {
            "lead_id": [
                None,
                *(0 if i % 3 == 0 else rng.randrange(25) for i in range(89)),
            ],
            "prev_stage": rng.choices(stages, k=90),
            "stage": rng.choices(stages, k=90),
            "event_ts": range(90),
            "tags_text": ["ANA", *rng.choices([*ADVISORS, *[None] * 7], k=89)],
        }
    )


@pytest.fixture(scope="module")
def history(spark, rows):
    return materialize(spark.createDataFrame(rows).coalesce(1), "history")


@pytest.mark.parametrize("statement", BATCHABLE_QUERIES + PER_ADVISOR_QUERIES)
def test_selection_matches_per_advisor_duckdb_results(rows, history, statement, caplog):
    with duckdb.connect() as connection:
        connection.register("df", rows)
        query = f"SELECT {COLUMNS} FROM ({statement}\n)"
        expected = [
            (advisor, *row)
            for advisor in ADVISORS
            for row in connection.execute(query, [f"%{advisor}%"]).fetchall()
        ]
    with caplog.at_level(logging.INFO, "funnelscope"), override_row_limits(
        history.sparkSession, 10
    ):
        selected_df = select_per_advisor(history, Roster(ADVISORS), statement)
    assert expected
    assert_same_rows(
        selected_df.selectExpr("advisor", *COLUMNS.split(", ")).collect(), expected
    )
    assert ("once per advisor" in caplog.text) == (statement in PER_ADVISOR_QUERIES)


@pytest.mark.parametrize(
    ("statement", "reads"),
    [
        (BATCHABLE_QUERIES[0], 3),
        (BATCHABLE_QUERIES[1], 4),
        (BATCHABLE_QUERIES[6], 3),
        (BATCHABLE_QUERIES[8], 4),
        (PER_ADVISOR_QUERIES[0], 1),
    ],
)
@pytest.mark.parametrize("advisors", [2, 7])
def test_scan_count_is_independent_of_roster_size(
    spark, history, statement, reads, advisors, monkeypatch
):
    """Expect one scan to sample IDs plus one per table reference, or a single scan when cached.

    ``EXISTS`` needs an additional scan for the distinct IDs.
    """
    monkeypatch.setattr(selection, "_RUNS_PER_PLAN", 4)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    roster = Roster([*ADVISORS, *(f"NAME {i}" for i in range(9))][:advisors])
    select_per_advisor(
        history.mapInArrow(count_rows, history.schema), roster, statement
    ).collect()
    assert rows_read.value == reads * 90


def test_only_tagged_rows_are_cross_joined_with_roster(history):
    selected_df = select_per_advisor(
        history, Roster(ADVISORS), f"{TAGGED_LEADS_QUERY} ORDER BY FECHA"
    )
    (unfiltered_scan_ancestors,) = operators_above(
        plan_text(selected_df),
        lambda line: "FileScan" in line and "(tags_text" not in line,
    )
    assert (
        "BroadcastNestedLoopJoin" not in unfiltered_scan_ancestors
        and "CartesianProduct" not in unfiltered_scan_ancestors
    )


def test_or_predicates_shuffle_history_once_without_broadcasting_subqueries(
    spark, history
):
    statement = f"SELECT * FROM df h WHERE {HAS_TAG} OR lead_id NOT IN {WON} OR lead_id IN {TAGGED_LEADS_SUBQUERY}"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        selected_df = select_per_advisor(history, Roster(ADVISORS), statement)
        plan = plan_text(selected_df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert selected_df.columns == ["advisor", *history.columns]
    (main_scan_ancestors,) = operators_above(
        plan, lambda line: "FileScan" in line and "event_ts" in line
    )
    assert main_scan_ancestors.count("Exchange") == 1
    ancestors_per_scan = operators_above(plan, lambda line: "FileScan" in line)
    assert len(ancestors_per_scan) == 4 and not any(
        "BroadcastExchange" in ancestors for ancestors in ancestors_per_scan
    )


def test_cte_can_shadow_df(history):
    cte_query = "SELECT * FROM df WHERE stage = 'new'"
    roster = Roster(ADVISORS[:1])
    selected_df = select_per_advisor(
        history, roster, f"WITH df AS ({cte_query}) {TAGGED_LEADS_QUERY}"
    )
    expected = select_per_advisor(
        history.where("stage = 'new'"), roster, TAGGED_LEADS_QUERY
    ).collect()
    assert expected
    assert_same_rows(selected_df.collect(), expected)
