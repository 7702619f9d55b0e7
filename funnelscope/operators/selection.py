"""Select each advisor's history rows with a user-supplied SQL statement."""

from __future__ import annotations

import logging
import re
import uuid
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from funnelscope.operators.membership import (
    LIST_KEY_COLUMN,
    MembershipPredicate,
    with_membership_flags,
)
from funnelscope.operators.roster import Roster
from funnelscope.operators.skew import HotKeys
from funnelscope.session import cached, materialize
from funnelscope.settings import SettingsError

logger = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("lead_id", "prev_stage", "stage", "event_ts")

# Starter query for teams to adapt: the full history of the leads tagged for the advisor.
TAGGED_LEADS_QUERY = (
    "SELECT * FROM df WHERE LEAD_ID IN (SELECT LEAD_ID FROM df WHERE ETIQUETAS LIKE $1)"
)

# Column aliases used by statements written against saved history files.
SAVED_COLUMN_NAMES = {
    "created_ts": "creacion_de_lead",
    "prev_stage": "ETAPA_ANTERIOR",
    "stage": "ETAPA_NUEVA",
    "event_ts": "FECHA",
    "funnel": "EMBUDO",
    "tags_text": "ETIQUETAS",
    "mailbox": "BUZON",
    "business_status": "ESTATUS DE NEGOCIO",
    "ruling_date": "FECHA DICTAMEN",
    "amount": "MONTO OTORGADO",
    "loss_reason": "MOTIVO LEAD PERDIDO",
}

# Per-advisor queries unioned into one plan when a statement cannot run for all advisors at once.
_RUNS_PER_PLAN = 32

# Columns hashed to salt the rows of a hot lead.
_SALT_COLUMNS = ("event_ts", "stage")

_ROSTER_SUBQUERY = "(SELECT col AS _advisor, concat('%', col, '%') AS _pattern FROM explode(:names)) roster"

# Matches quoted text (group 1), a comment (group 2), or the parameter marker.
_TOKEN = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|(--[^\n]*|/\*.*?\*/)|(?:\$1|:pattern)\b""",
    re.DOTALL,
)

# Patterns for masked SQL: the WHERE clause of a query on ``df`` alone, and its predicates.
_CLAUSES = "GROUP|HAVING|WINDOW|ORDER|SORT|CLUSTER|DISTRIBUTE|LIMIT|OFFSET"
_SET_OPERATORS = "UNION|INTERSECT|EXCEPT|MINUS"
_FILTERED_TABLE = re.compile(
    r"(?is)\bFROM\s+(?P<table>df)(?:(?:\s+AS)?\s+(?P<alias>\w+))?\s+(?P<condition>WHERE\b.*?)"
    rf"(?=\s(?:{_CLAUSES}|{_SET_OPERATORS})\s|\Z)"
)
_IN_PREDICATE = re.compile(
    r"(?i)\b(?:WHERE|AND)\s+(?P<test>(?:\w+\.)?(?P<column>\w+)\s+IN\s*\((?P<list> *)\))"
    r"(?=\s*(?:AND\b|\Z))"
)
_SUBQUERY_PREDICATE = re.compile(
    r"(?i)(?:\b(?:WHERE|AND|OR|NOT|WHEN)\s+|\(\s*)"
    r"(?P<test>(?:EXISTS|(?:\w+\.)?(?P<column>\w+)\s+(?P<negation>NOT\s+)?IN)\s*\((?P<list> +)\))"
)
_OR_OR_CASE = re.compile(r"(?i)\b(?:OR|CASE)\b")
_EQUALS = r"(?:(?<![<>!])=|<=>|IS\s+NOT\s+DISTINCT\s+FROM)"
_SELECT_OR_PIPE = re.compile(r"(?i)\bSELECT\b|\|>")
_WITH_CLAUSE = re.compile(r"(?is)\s*WITH\b(?P<names>.*?)(?=\b(?:SELECT|FROM)\b|\Z)")

_PARENTHESIS = re.compile(r"\(")
_SUBQUERY = re.compile(r"(?i)\([\s(]*(?:SELECT|WITH|FROM|TABLE|VALUES)\b")


def select_per_advisor(history: DataFrame, roster: Roster, statement: str) -> DataFrame:
    """Return the rows ``statement`` selects for each advisor, with ``advisor`` as the first column.

    The statement is a Spark SQL query over the table ``df``, which is the materialized ``history``
    plus the aliases in ``SAVED_COLUMN_NAMES``. Column names may be double-quoted. The parameter,
    written ``$1`` or ``:pattern``, is the advisor's name wrapped in ``%`` wildcards. Advisor names
    are bound as parameters, never interpolated into the SQL.

    The number of history scans is independent of the roster size. Where possible, the statement
    runs once as a lateral subquery of the roster; see :meth:`_StatementRunner.for_all`. Otherwise
    it runs per advisor, and all runs share one cached scan.

    Raises:
        SettingsError: If the statement is invalid or its result lacks a required column.
    """
    statement = statement.strip().rstrip(";").rstrip()
    with _StatementRunner(history) as runner:
        try:
            empty_df = _normalise_column_names(runner.for_one("", statement)).limit(0)
        except AnalysisException as error:
            raise SettingsError(
                f"the selection statement is invalid: {error}"
            ) from error
        if missing := [
            name for name in REQUIRED_COLUMNS if name not in empty_df.columns
        ]:
            raise SettingsError(
                f"the selection statement does not return {', '.join(missing)}"
            )
        if not roster.advisors:
            return empty_df
        if (rows := runner.for_all(roster, statement)) is None:
            logger.info(
                "running the selection once per advisor, over one scan of the history"
            )
            rows = runner.for_each(roster, statement)
        return _normalise_column_names(rows)


@dataclass(frozen=True)
class _TextEdit:
    """Replacement text for a span of a statement."""

    start: int
    end: int
    text: str


class _StatementRunner(ExitStack):
    """Context manager that runs SQL statements with the history exposed as the table ``df``."""

    def __init__(self, history: DataFrame) -> None:
        super().__init__()
        self._spark = history.sparkSession
        self._history = history
        self._view = self._as_view(history)
        self._hot_keys = cache(lambda key: HotKeys.sampled(history, [key]))
        self._own_names = {name.lower(): name for name in history.columns} | {
            alias.lower(): name
            for name, alias in SAVED_COLUMN_NAMES.items()
            if name in history.columns
        }
        # Suppress PySpark's logging of errors that are handled here.
        query_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
        log_filter = logging.Filter("none")
        query_logger.addFilter(log_filter)
        self.callback(query_logger.removeFilter, log_filter)

    def for_one(self, advisor: str, statement: str) -> DataFrame:
        source = f"({self._in_spark_sql(statement, ':pattern')})"
        rows = self._select(source, pattern=f"%{advisor}%")
        return rows.drop("advisor").select(lit(advisor).alias("advisor"), "*")

    def for_each(self, roster: Roster, statement: str) -> DataFrame:
        """Run the statement per advisor on the cached history and materialize the results."""
        batches = []
        with cached(self._history):
            for offset in range(0, len(roster.advisors), _RUNS_PER_PLAN):
                advisors = roster.advisors[offset : offset + _RUNS_PER_PLAN]
                results = (self.for_one(advisor, statement) for advisor in advisors)
                batches.append(
                    materialize(reduce(DataFrame.union, results), "selected")
                )
        return reduce(DataFrame.union, batches)

    def for_all(self, roster: Roster, statement: str) -> DataFrame | None:
        """Run the statement as a lateral subquery of the roster; return None if Spark rejects it.

        Spark cannot resolve the outer advisor reference inside nested subqueries. The ``IN`` and
        ``EXISTS`` predicates of a query on ``df`` are therefore precomputed for all advisors at
        once, and the query is rewritten to read the resulting rows instead of ``df``.
        """
        masked_sql = _mask_statement(statement)
        # A quoted CTE name is masked as underscores, so it could also be ``df``.
        shadows_history = any(
            name.strip("_") in ("df", "") for name in _get_cte_names(masked_sql)
        )
        query_matches = () if shadows_history else _FILTERED_TABLE.finditer(masked_sql)
        edits = [
            edit
            for match in query_matches
            for edit in self._answer(roster, statement, match)
        ]
        for edit in sorted(edits, key=lambda edit: -edit.start):
            statement = statement[: edit.start] + edit.text + statement[edit.end :]

        if (rows := self._beside_roster(roster, statement)) is None:
            return None
        return rows.drop("advisor", "_pattern").withColumnRenamed("_advisor", "advisor")

    def _answer(
        self, roster: Roster, statement: str, query_match: re.Match
    ) -> list[_TextEdit]:
        """Return edits that replace a query's subquery predicates with precomputed results."""
        if _SELECT_OR_PIPE.search(query_match["condition"]):
            return []
        rows, edits = self._narrow(roster, statement, query_match)
        alias = _extract_group(statement, query_match, "alias") or "df"
        predicates = []
        for match in _SUBQUERY_PREDICATE.finditer(
            _mask_statement(statement, _SUBQUERY), *query_match.span("condition")
        ):
            needs_rewrite = all(edit.start != match.start("test") for edit in edits)
            if needs_rewrite and (
                predicate := self._list_test(roster, statement, match, alias)
            ):
                predicate_sql = f"({match['negation'] or ''}{predicate.sql('$1')})"
                edits.append(_TextEdit(*match.span("test"), predicate_sql))
                predicates.append(predicate)
        if not edits:
            return []

        source = self._as_view(
            with_membership_flags(rows, predicates, self._hot_keys, _SALT_COLUMNS)
        )
        if LIST_KEY_COLUMN in rows.columns:
            source = f"(SELECT * EXCEPT ({LIST_KEY_COLUMN}) FROM {source} WHERE {LIST_KEY_COLUMN} = $1)"
        if predicates:
            # Move the condition into a subquery so that ``*`` does not expose the flag columns.
            source = f"(SELECT * EXCEPT ({', '.join(predicate.name for predicate in predicates)}) FROM {source}"
            end = query_match.start("condition") + len(
                query_match["condition"].rstrip()
            )
            edits.append(_TextEdit(end, end, f") {alias} "))
        return [
            *edits,
            _TextEdit(
                *query_match.span("table"),
                source if query_match["alias"] else f"{source} df",
            ),
        ]

    def _narrow(
        self, roster: Roster, statement: str, query_match: re.Match
    ) -> tuple[DataFrame, list[_TextEdit]]:
        """Apply the conjunctive ``IN`` predicates on one column as a single join.

        Returns the filtered rows and the edits that replace those predicates with ``true``.
        """
        join_key, value_dfs, edits = None, [], []
        is_conjunction = not _OR_OR_CASE.search(query_match["condition"])
        for match in _IN_PREDICATE.finditer(
            query_match.string, *query_match.span("condition")
        ):
            column = self._column(_extract_group(statement, match, "column"))
            if is_conjunction and column and join_key in (None, column):
                if (
                    values_df := self._listed(
                        roster, _extract_subquery(statement, match), column
                    )
                ) is not None:
                    join_key = column
                    value_dfs.append(values_df)
                    edits.append(_TextEdit(*match.span("test"), "true "))
        if not value_dfs:
            return self._history, []
        common_keys_df = reduce(_natural_join, value_dfs)
        rows = self._hot_keys(join_key).join(
            self._history, common_keys_df, _SALT_COLUMNS
        )
        return (
            rows.select(*self._history.columns, *common_keys_df.drop(join_key).columns),
            edits,
        )

    def _list_test(
        self, roster: Roster, statement: str, match: re.Match, alias: str
    ) -> MembershipPredicate | None:
        subquery = _extract_subquery(statement, match)
        values_df = None
        if not match["column"]:
            values_df = self._matched(roster, subquery, alias)
        # A second pair of parentheses makes it a scalar subquery.
        elif not _extract_group(statement, match, "list").lstrip().startswith("("):
            if column := self._column(_extract_group(statement, match, "column")):
                values_df = self._listed(roster, subquery, column)
        return (
            None
            if values_df is None
            else MembershipPredicate(values_df, null_is_a_key=not match["column"])
        )

    def _listed(self, roster: Roster, subquery: str, column: str) -> DataFrame | None:
        """Return an uncorrelated subquery's distinct values, per advisor if it is parameterised."""
        if _has_parameter(subquery):
            rows = self.for_all(roster, subquery)
            pattern_columns = [
                concat(lit("%"), "advisor", lit("%")).alias(LIST_KEY_COLUMN)
            ]
        else:
            rows, pattern_columns = self._alone(subquery), []
        expected_types = [self._history.schema[column].dataType]
        if (
            rows is None
            or [field.dataType for field in rows.schema[1:]] != expected_types
        ):
            return None
        return rows.toDF("advisor", column).select(column, *pattern_columns).distinct()

    def _matched(self, roster: Roster, subquery: str, alias: str) -> DataFrame | None:
        """Return, per advisor, the key values for which a correlated subquery returns a row.

        The subquery must reference exactly one column of the outer table ``alias`` and compare it
        for equality.
        """
        reference_pattern = rf"""(?<![\w.]){re.escape(alias)}\.(\w+|"[^"]*"|`[^`]*`)"""
        outer_columns = {
            self._column(name)
            for name in re.findall(reference_pattern, subquery, re.IGNORECASE)
        }
        equality_pattern = (
            rf"{_EQUALS}\s*{reference_pattern}|{reference_pattern}\s*{_EQUALS}"
        )
        if (
            len(outer_columns) != 1
            or None in outer_columns
            or not re.search(equality_pattern, subquery, re.IGNORECASE)
        ):
            return None
        if not _has_parameter(subquery) or self._alone(subquery) is not None:
            return None
        (key,) = outer_columns
        keys_view = self._as_view(self._history.select(key).distinct())
        projection = f"{alias}.`{key}`, roster._pattern AS {LIST_KEY_COLUMN}"
        rows = self._beside_roster(
            roster, subquery, projection, f"JOIN {keys_view} {alias}"
        )
        return None if rows is None else rows.distinct()

    def _alone(self, subquery: str) -> DataFrame | None:
        try:
            return self.for_one("", subquery)
        except AnalysisException:
            return None

    def _beside_roster(
        self,
        roster: Roster,
        statement: str,
        projection: str = "*",
        join_clause: str = "",
    ) -> DataFrame | None:
        body = self._in_spark_sql(statement, "roster._pattern")
        source = f"(SELECT {projection} FROM {_ROSTER_SUBQUERY} {join_clause} JOIN LATERAL ({body}))"
        try:
            return self._select(source, names=lit(list(roster.advisors)))
        except AnalysisException:
            return None

    def _column(self, name: str) -> str | None:
        return self._own_names.get(name.strip('"`').lower())

    def _as_view(self, rows: DataFrame) -> str:
        aliases = {
            alias: col(name)
            for name, alias in SAVED_COLUMN_NAMES.items()
            if name in rows.columns
        }
        view = f"history_{uuid.uuid4().hex}"
        rows.withColumns(aliases).createTempView(view)
        self.callback(self._spark.catalog.dropTempView, view)
        return view

    def _select(self, source: str, **params: object) -> DataFrame:
        query = f"WITH df AS (SELECT * FROM {self._view}) SELECT * FROM {source}"
        return self._spark.sql(query, args=params)

    def _in_spark_sql(self, statement: str, parameter: str) -> str:
        def replace_token(match: re.Match) -> str:
            if match.lastindex is None:
                return parameter
            is_column = match[0][0] == '"' and match[0][1:-1].lower() in self._own_names
            return f"`{match[0][1:-1]}`" if is_column else match[0]

        # The newline terminates any trailing line comment.
        return _TOKEN.sub(replace_token, statement) + "\n"


def _mask_statement(statement: str, opening_pattern: re.Pattern = _PARENTHESIS) -> str:
    """Mask quoted text, comments and parameter markers, preserving character offsets.

    Also blanks the contents of parentheses whose opening matches ``opening_pattern``.
    """
    masked_sql = _TOKEN.sub(
        lambda match: (" " if match[2] else "_") * len(match[0]), statement
    )
    masked_chars, depth = [], 0
    for offset, character in enumerate(masked_sql):
        depth -= depth > 0 and character == ")"
        masked_chars.append(" " if depth else character)
        depth += character == "(" and bool(
            depth or opening_pattern.match(masked_sql, offset)
        )
    return "".join(masked_chars)


def _extract_group(statement: str, masked_match: re.Match, group: str) -> str:
    return statement[slice(*masked_match.span(group))]


def _has_parameter(statement: str) -> bool:
    return any(match.lastindex is None for match in _TOKEN.finditer(statement))


def _words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def _get_cte_names(masked_sql: str) -> set[str]:
    """Return the CTE names defined in the statement's ``WITH`` clause."""
    with_clause = _WITH_CLAUSE.match(masked_sql)
    return _words(with_clause["names"]) - {"as"} if with_clause else set()


def _extract_subquery(statement: str, match: re.Match) -> str:
    """Return a predicate's subquery, prefixed with the ``WITH`` clause if it references a CTE."""
    subquery = _extract_group(statement, match, "list")
    masked_sql = _mask_statement(statement)
    if _get_cte_names(masked_sql) & _words(subquery):
        return statement[: _WITH_CLAUSE.match(masked_sql).end()] + subquery
    return subquery


def _natural_join(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.join(other, [name for name in one.columns if name in other.columns])


def _normalise_column_names(rows: DataFrame) -> DataFrame:
    """Rename result columns to the library's canonical names, dropping redundant aliases."""
    rows = rows.toDF(*map(str.lower, rows.columns))
    redundant_aliases = [
        alias for name, alias in SAVED_COLUMN_NAMES.items() if name in rows.columns
    ]
    return rows.drop(*redundant_aliases).withColumnsRenamed(
        {alias: name for name, alias in SAVED_COLUMN_NAMES.items()}
    )
