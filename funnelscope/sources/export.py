"""CSV export of published tables for use in spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, to_json
from pyspark.sql.types import AtomicType, DataType, StringType

from funnelscope.sources.store import Version


def _to_csv_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        # Tags are untrusted input, so escape formula prefixes to prevent CSV injection.
        return regexp_replace(value, r"\A(?=[=+\-@\t\r])", "'")
    return value if isinstance(data_type, AtomicType) else to_json(value)


def export_csv(version: Version, table_name: str, output_dir: str) -> None:
    """Write a Parquet table to a new folder as UTF-8 CSV files that each fit on one sheet."""
    df = version.read_checked(table_name, required=())
    # Names such as "$0.30" are not valid column references, so columns are renamed by position.
    renamed = df.toDF(*map(str, range(len(df.columns))))
    csv_columns = (
        _to_csv_value(col(field.name), field.dataType) for field in renamed.schema
    )
    writer = renamed.select(*csv_columns).toDF(*df.columns).write
    writer.options(
        maxRecordsPerFile=1_000_000, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
