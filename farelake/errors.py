"""Classify Spark exceptions as input errors or infrastructure failures."""

from __future__ import annotations

import re

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import AnalysisException, PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Spark error conditions raised when a value cannot be converted to the target type.
CONVERSION_CONDITIONS = frozenset(
    {
        "CANNOT_PARSE_TIMESTAMP",
        "CAST_INVALID_INPUT",
        "CAST_OVERFLOW",
        "CONVERSION_INVALID_INPUT",
        "DATETIME_FIELD_OUT_OF_BOUNDS",
        "INVALID_FORMAT",
        "INVALID_INTERVAL_FORMAT",
        "NUMERIC_OUT_OF_SUPPORTED_RANGE",
        "NUMERIC_VALUE_OUT_OF_RANGE",
    }
)


def get_error_conditions(error: Exception) -> set[str]:
    """Return the top-level error conditions of an exception and its cause chain.

    Messages are not parsed because they can contain caller-controlled text.
    """
    conditions = (
        {error.getCondition()} if isinstance(error, PySparkException) else set()
    )
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        if is_instance_of(
            SparkContext._gateway, cause, "org.apache.spark.SparkThrowable"
        ):
            conditions.add(cause.getCondition())
        cause = cause.getCause()
    return {condition.partition(".")[0] for condition in conditions if condition}


def is_invalid_query(error: Exception) -> bool:
    """Return whether this is a non-retryable syntax, name resolution, type or conversion error."""
    return isinstance(error, AnalysisException) or bool(
        get_error_conditions(error) & CONVERSION_CONDITIONS
    )


def is_data_error(error: Exception) -> bool:
    """Return whether a job failed because of a bad file or value rather than a cluster problem."""
    return "FAILED_READ_FILE" in get_error_conditions(error) or is_invalid_query(error)


def format_error_message(error: Exception) -> str:
    """Return the error message without stack traces or query plans."""
    if isinstance(error, Py4JJavaError):
        message = error.java_exception.getMessage() or error.java_exception.toString()
    else:
        message = str(error)
    return re.split(r";\n|\n\s+at |\n\nJVM stacktrace:", message.strip(), maxsplit=1)[
        0
    ].strip()
