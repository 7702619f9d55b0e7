"""Tests that a catalog diff flags exactly the (funnel, status) pairs whose labels changed."""

from itertools import product

import pytest
from pyspark.sql import Row

from funnelscope.operators.catalog import Catalog
from tests.support import plan_text

PIPELINE_STAGE_PAIRS = list(product((1, 2, 9, None), (10, 20, 142, 99, None)))


def catalog(name="Two", won="Won", sort_no=1, order=(1, 2), alias_no=1):
    def make_funnel(funnel_id, name, *stages):
        statuses = [
            Row(status_id=s, stage_name=n, sort_no=position)
            for s, n, position in stages
        ]
        catalog_no = order[funnel_id - 1]
        return Row(
            pipeline_id=funnel_id,
            catalog_no=catalog_no,
            funnel_name=name,
            statuses=statuses,
        )

    funnels = [
        make_funnel(1, "One", (10, "New", sort_no), (142, won, 2)),
        make_funnel(2, name, (20, "Offer", 1), (142, "Closed", 2)),
    ]
    return Catalog(funnels, [Row(alias_no=alias_no, funnel_alias="ONE", pipeline_id=1)])


@pytest.fixture(scope="module")
def leads(spark):
    schema = "places array<struct<funnel_id:long,status_id:long>>"
    return spark.createDataFrame([([pair],) for pair in PIPELINE_STAGE_PAIRS], schema)


@pytest.mark.parametrize(
    ("change", "is_reached"),
    [
        ({"name": "Other"}, lambda funnel, status: funnel == 2),
        ({"won": "Sold"}, lambda funnel, status: status == 142 and funnel != 2),
        ({"sort_no": 5}, lambda funnel, status: status == 10),
        (
            {"order": (2, 1)},
            lambda funnel, status: status == 142 and funnel not in (1, 2),
        ),
        ({"alias_no": 3}, lambda funnel, status: True),
    ],
)
def test_catalog_change_flags_only_affected_stages(leads, change, is_reached):
    affected_rows = leads.where(
        catalog(**change).differs_from(catalog(), "places")
    ).collect()
    assert {tuple(row.places[0]) for row in affected_rows} == {
        p for p in PIPELINE_STAGE_PAIRS if is_reached(*p)
    }


def test_skips_stage_lookup_when_id_mappings_are_unchanged(leads):
    differs = catalog(order=(5, 6)).differs_from(catalog(), "places")
    assert "exists(" not in plan_text(leads.select(differs))
