"""Tuple-syntax text export: rows as ``(a,b)``, bags as ``{(..),(..)}``, null as empty text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import write_lines


def _scalar(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return tuple_text([c[f.name] for f in dtype.fields], [f.dataType for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        if isinstance(inner, T.StructType):
            items = F.transform(c, lambda t: _field_text(t, inner))
        else:
            items = F.transform(c, lambda x: F.concat(F.lit("("), _scalar(x), F.lit(")")))
        return F.concat(F.lit("{"), F.coalesce(F.array_join(items, ","), F.lit("")), F.lit("}"))
    return _scalar(c)


def tuple_text(fields: list[Column], types: list[T.DataType] | None = None) -> Column:
    """``(f1,f2,...)``: scalars as plain text, nested structs as tuples, arrays as bags."""
    types = types or [T.StringType()] * len(fields)
    return F.concat(F.lit("("), F.concat_ws(",", *[_field_text(f, t) for f, t in zip(fields, types)]), F.lit(")"))


def tuple_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row of ``df`` in tuple syntax, driven by the schema."""
    fields = df.schema.fields
    return df.select(tuple_text([F.col(f.name) for f in fields], [f.dataType for f in fields]).alias("line"))


def export_tuples(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as tuple-syntax text lines to a new folder and return the lines read back."""
    return write_lines(tuple_lines(df), path)
