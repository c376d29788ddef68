"""The column functions that SQL users need, registered as temporary SQL functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The numbered list text of a pipe-separated string, as ``tessera.functions.enumerate_list``.
_TRIMMED = r"regexp_replace(s, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '')"
_STRIPPED = f"regexp_replace({_TRIMMED}, '[|]+$', '')"
_PARTS = (
    f"CASE WHEN s IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
    f"WHEN {_TRIMMED} <> '' AND {_STRIPPED} = '' THEN CAST(array() AS ARRAY<STRING>) "
    f"ELSE split({_STRIPPED}, '[|]', -1) END"
)
_NUMBERED = f"transform({_PARTS}, (p, i) -> concat(CAST(i + 1 AS STRING), ') ', p))"
ENUMERATE_LIST_BODY = (
    f"CASE WHEN s IS NULL OR size({_NUMBERED}) = 0 THEN CAST(NULL AS STRING) "
    f"WHEN size({_NUMBERED}) = 1 THEN concat(element_at({_NUMBERED}, 1), ' ') "
    f"ELSE concat(array_join(slice({_NUMBERED}, 1, size({_NUMBERED}) - 1), ', '), ' & ', "
    f"element_at({_NUMBERED}, size({_NUMBERED})), ' ') END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Create ``enumerate_list(s STRING)`` for SQL queries of this session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION enumerate_list(s STRING) RETURNS STRING RETURN {ENUMERATE_LIST_BODY}")
