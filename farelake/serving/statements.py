"""Classify SQL statements with Spark's parser, without analyzing or executing them."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

# Logical plan node names of the commands that are read-only or change only session state.
_SESSION_COMMANDS = frozenset(
    {
        "CreateVariable",
        "CreateViewCommand",
        "DropVariable",
        "ExplainCommand",
        "RefreshFunction",
        "RefreshTable",
        "ResetCommand",
        "SetCatalogAndNamespace",
        "SetCommand",
        "SetNamespaceCommand",
        "SetVariable",
    }
)
_INSPECTION_PREFIXES = ("Describe", "Show")

# These commands are allowed only for temporary functions.
_FUNCTION_COMMANDS = frozenset(
    {"CreateFunctionCommand", "CreateSQLFunctionCommand", "DropFunctionCommand"}
)


def is_query(spark: SparkSession, sql_text: str) -> bool:
    """Return whether the SQL is a well-formed query rather than a command. DESCRIBE QUERY accepts only queries."""
    try:
        return (
            _parse_plan(spark, f"DESCRIBE QUERY {sql_text}").nodeName()
            == "DescribeQueryCommand"
        )
    except ParseException:
        return False


def is_read_only(spark: SparkSession, sql_text: str) -> bool:
    """Return whether the statement leaves storage and the catalog unchanged. Invalid syntax raises `ParseException`."""
    plan = _parse_plan(spark, sql_text)
    node_name = plan.nodeName()
    if node_name in _FUNCTION_COMMANDS:
        return plan.isTemp()
    if node_name == "DropView":
        return _is_temporary_or_absent(spark, plan.child())
    return (
        node_name in _SESSION_COMMANDS
        or node_name.startswith(_INSPECTION_PREFIXES)
        or is_query(spark, sql_text)
    )


def _is_temporary_or_absent(spark: SparkSession, view: JavaObject) -> bool:
    """Return whether the view is temporary or missing. False for a dynamic identifier, which could name any view."""
    if view.nodeName() != "UnresolvedIdentifier":
        return False
    escaped_parts = (
        view.nameParts().apply(index).replace("`", "``")
        for index in range(view.nameParts().size())
    )
    quoted_name = ".".join(f"`{part}`" for part in escaped_parts)
    return (
        not spark.catalog.tableExists(quoted_name)
        or spark.catalog.getTable(quoted_name).isTemporary
    )


def _parse_plan(spark: SparkSession, sql_text: str) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser().parsePlan(sql_text)
