"""Independent reference implementations of the queries in DuckDB SQL.

Each ``.sql`` file is a single query over the input tables and the other files, written for
clarity rather than performance. The tests compare the Spark query results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SPACE = r"[\s\v\x{85}\p{Z}]"

# Macros available to the SQL files. Each takes a single argument, ``v``.
_SQL_MACROS = {
    "cell_time": """CASE WHEN v.kind IS DISTINCT FROM 'number' THEN written_time(v.text)
        WHEN try_cast(v.text AS DOUBLE) >= 1 AND try_cast(v.text AS DOUBLE) < 2958466
        THEN TIMESTAMP '1899-12-30' + to_seconds(round(try_cast(v.text AS DOUBLE) * 86400)) END""",
    "written_time": r"""CASE WHEN regexp_full_match(trimmed(v),
            '\d\d?/\d\d?/\d{4}( \d\d?:\d\d?(:\d\d?)?)?|\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?')
        THEN try_strptime(trimmed(v),
            ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
             '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END""",
    "folded": f"trim(regexp_replace(lower(strip_accents(coalesce(v, ''))), '{_SPACE}+', ' ', 'g'))",
    "trimmed": f"regexp_replace(v, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "local_time": "make_timestamp((v - 6 * 3600) * 1000000)",
    "rounded_days": "round_even(v::DOUBLE / 86400 * 100, 0) / 100",
    "whole_number": r"try_cast(regexp_extract(v, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT)",
    "money": r"""try_cast(regexp_extract(regexp_replace(v, '[$, ]', '', 'g'), '^[+-]?\d+(\.\d+)?$')
        AS DECIMAL(18, 2))""",
    "json_integer": "if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS BIGINT), NULL)",
    "valid_json": "(CASE WHEN json_valid(v) THEN v END)::JSON",
}


def build_statement(name: str) -> str:
    """Build a single statement from ``<name>.sql`` that depends only on the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {_expand_macros(cte_sql)}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add ``<name>.sql`` to ``ctes`` after recursively adding the files it depends on."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if table not in ctes and files(__package__).joinpath(f"{table}.sql").is_file():
            _collect_dependencies(table, ctes)
    ctes[name] = sql


def _expand_macros(sql: str) -> str:
    while match := re.search(rf"\b({'|'.join(_SQL_MACROS)})\(", sql):
        end, depth = match.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        argument = sql[match.end() : end - 1]
        expansion = (
            f"list_transform([{argument}], lambda v: {_SQL_MACROS[match[1]]})[1]"
        )
        sql = sql[: match.start()] + expansion + sql[end:]
    return sql
