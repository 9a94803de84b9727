"""Run ad hoc SQL queries against the three marts.

Each statement is parsed by Spark and its unresolved logical plan is validated, so a rejected
statement never reads or modifies data. This guards against user mistakes and unsafe LLM-generated
SQL. It is not a substitute for storage permissions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardbook.common.frames import TableReader
from wardbook.operators.reports import validate_limit
from wardbook.schema import MARTS

DEFAULT_ROWS = 50
MAX_ROWS = 500

# Plan nodes that write data, run scripts, or resolve a table or function name dynamically.
_FORBIDDEN_NODES = re.compile(
    r"Insert|Overwrite|AppendData|DeleteFrom|UpdateTable|MergeInto|Script|UnresolvedIdentifier"
)
_FORBIDDEN_FUNCTIONS = {"reflect", "try_reflect", "java_method"}

# Match a line comment, or a block comment with up to two levels of nested comments.
_BLOCK_COMMENT_CHAR = r"(?!/\*|\*/)."
_COMMENT = rf"--[^\r\n]*+|/\*(?:{_BLOCK_COMMENT_CHAR}|/\*(?:{_BLOCK_COMMENT_CHAR}|/\*.*?\*/)*+\*/)*+\*/"
_WHITESPACE_OR_COMMENTS = rf"(?:\s|{_COMMENT})*+"

# Strip syntax that we accept but Spark doesn't here: a mart's ``analytics.`` qualifier and a
# trailing semicolon. The last alternative preserves literals, quoted identifiers and comments.
_STRIP_PATTERN = re.compile(
    rf"(?<![\w.`])(?:analytics|`analytics`){_WHITESPACE_OR_COMMENTS}\.{_WHITESPACE_OR_COMMENTS}(?=`?(?:{'|'.join(MARTS)})\b)"
    rf"|;(?=(?:{_WHITESPACE_OR_COMMENTS};?)*+\Z)"
    rf"""|(\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|{_COMMENT})""",
    re.IGNORECASE | re.DOTALL,
)


class QueryRejectedError(ValueError):
    """Raised when a statement is not a single read-only query on the marts."""


def run_mart_query(
    spark: SparkSession, read_table: TableReader, sql: str, max_rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Run one query and return up to ``max_rows`` rows. ``read_table`` loads a mart by name."""
    validate_limit(max_rows, MAX_ROWS)
    sql = _STRIP_PATTERN.sub(r"\1", sql)
    for name in _validate_and_get_marts(spark, sql):
        read_table(name).createOrReplaceTempView(name)
    return spark.sql(sql).limit(max_rows)


def _validate_and_get_marts(spark: SparkSession, sql: str) -> set[str]:
    """Return the marts the query reads. Raise ``QueryRejectedError`` if it does anything else."""
    if "${" in sql:
        # Spark would substitute config values and environment variables, even inside a literal.
        raise QueryRejectedError("a query may not hold ${")
    catalyst = spark._jvm.org.apache.spark.sql.catalyst.analysis
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
        # Resolve CTEs with Spark's own scoping rules, so the remaining relations are real tables.
        plan = catalyst.CTESubstitution.apply(plan)
    except AnalysisException as error:
        raise QueryRejectedError(f"not a single query: {error}") from error

    def is_built_in(function_name: str) -> bool:
        identifier = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(
            function_name
        )
        registries = (catalyst.FunctionRegistry, catalyst.TableFunctionRegistry)
        return any(
            registry.builtin().functionExists(identifier) for registry in registries
        )

    window_nodes = list(
        _iter_plan_nodes([json.loads(spec.toJSON()) for spec in _named_windows(plan)])
    )
    if any("plan" in node for node in window_nodes):
        raise QueryRejectedError("a named window may not hold a subquery")

    referenced_tables = set()
    for node in [*_iter_plan_nodes(json.loads(plan.toJSON())), *window_nodes]:
        node_type = node["class"].rpartition(".")[2]
        if _FORBIDDEN_NODES.search(node_type):
            raise QueryRejectedError(f"{node_type} is not allowed in a query")
        if node_type == "UnresolvedRelation":
            referenced_tables.add(_normalize_identifier(node["multipartIdentifier"]))
        elif node_type in (
            "UnresolvedFunction",
            "UnresolvedTableValuedFunction",
            "UnresolvedGenerator",
        ):
            function_name = _normalize_identifier(node.get("nameParts") or node["name"])
            if function_name in _FORBIDDEN_FUNCTIONS or not is_built_in(function_name):
                raise QueryRejectedError(f"the function {function_name} is not allowed")
    if disallowed_tables := sorted(referenced_tables.difference(MARTS)):
        raise QueryRejectedError(
            f"only the marts can be queried, not {', '.join(disallowed_tables)}"
        )
    return referenced_tables


def _named_windows(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield all WINDOW clause definitions, which are omitted from the plan's JSON."""
    if plan.nodeName() == "WithWindowDefinition":
        yield from _iter_java_collection(plan.windowDefinitions().values())
    for child in [
        *_iter_java_collection(plan.children()),
        *_iter_java_collection(plan.subqueries()),
    ]:
        yield from _named_windows(child)


def _iter_java_collection(collection: JavaObject) -> Iterator[JavaObject]:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _iter_plan_nodes(plan: object) -> Iterator[dict]:
    """Yield every operator and expression in a plan's JSON, including subqueries."""
    if isinstance(plan, dict):
        if "class" in plan:
            yield plan
        plan = list(plan.values())
    if isinstance(plan, list):
        for child in plan:
            yield from _iter_plan_nodes(child)


def _normalize_identifier(parts: str | dict) -> str:
    if isinstance(parts, dict):
        return ".".join(
            parts[key] for key in ("database", "funcName") if key in parts
        ).lower()
    return parts[1:-1].replace(", ", ".").lower()
