"""Tests that scratch tables are written to the shared folder and deleted when their job ends."""

from pathlib import Path
from urllib.parse import urlparse

from funnelscope.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    shared_folder,
)


def _first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(unscoped_df.where("id > 0"), "inside")
        )
        assert scoped_df.count() == 2
    assert not _first_input_file(scoped_df).exists()
    assert unscoped_df.count() == 3
    assert _first_input_file(unscoped_df).is_relative_to(
        urlparse(shared_folder(spark)).path
    )
