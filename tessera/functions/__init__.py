"""Column expressions. Every function here returns a native Spark ``Column`` (no Python UDFs)."""

from tessera.functions.dates import age_fraction, age_years, birth_date, birth_date_problem, half_up_text
from tessera.functions.text import (
    enumerate_list,
    id_set,
    id_tokens,
    java_trim,
    name_list,
    rejected_tokens,
    split_fields,
    whole_integer,
)

__all__ = [
    "age_fraction",
    "age_years",
    "birth_date",
    "birth_date_problem",
    "enumerate_list",
    "half_up_text",
    "id_set",
    "id_tokens",
    "java_trim",
    "name_list",
    "rejected_tokens",
    "split_fields",
    "whole_integer",
]
