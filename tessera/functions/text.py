"""Text expressions: delimited id lists, trimmed fields and numbered list formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal integer, optionally negative; range is checked by the cast to BIGINT.
WHOLE_INTEGER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_integer(token: Column | str) -> Column:
    """The token as BIGINT when it is only decimal digits (with an optional leading minus) and fits
    in 64 bits, else null."""
    t = _col(token)
    return F.when(t.rlike(WHOLE_INTEGER), t.try_cast("bigint"))


def id_tokens(text: Column | str, sep: str = ",") -> Column:
    """Non-empty, blank-trimmed tokens of a delimited list; null text gives an empty array."""
    parts = F.split(_col(text), re.escape(sep), -1)
    trimmed = F.transform(parts, lambda t: F.trim(t))
    return F.coalesce(F.filter(trimmed, lambda t: t != ""), F.array().cast("array<string>"))


def id_set(text: Column | str, owner: Column | str | None = None, sep: str = ",") -> Column:
    """The distinct whole-integer ids of a delimited list, ascending, without ``owner``'s own id.

    Tokens that are not whole integers are dropped; see ``rejected_tokens`` to count them.
    """
    ids = F.transform(id_tokens(text, sep), lambda t: whole_integer(t))
    if owner is None:
        kept = F.filter(ids, lambda x: x.isNotNull())
    else:
        o = _col(owner)
        kept = F.filter(ids, lambda x: x.isNotNull() & (x != o))
    return F.array_sort(F.array_distinct(kept))


def rejected_tokens(text: Column | str, sep: str = ",") -> Column:
    """How many non-empty tokens of a delimited list are not whole integers (INT)."""
    return F.size(F.filter(id_tokens(text, sep), lambda t: whole_integer(t).isNull())).cast("int")


def name_list(text: Column | str, sep: str = "|") -> Column:
    """Blank-trimmed, non-empty names of a delimited list, in written order, case kept."""
    parts = F.split(_col(text), re.escape(sep), -1)
    return F.filter(F.transform(parts, lambda t: F.trim(t)), lambda t: t != "")


def java_trim(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (control characters and blanks)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields, as JVM string splitting does.

    An empty string gives one empty field; a string of only separators gives no fields.
    """
    t = _col(text)
    q = re.escape(sep)
    stripped = F.regexp_replace(t, f"(?:{q})+$", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when((t != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def enumerate_list(text: Column | str, sep: str = "|") -> Column:
    """Format a delimited list as numbered text: ``A|B|C`` becomes ``1) A, 2) B & 3) C ``.

    The whole text is trimmed (``java_trim``) but the parts are not. Inner empty parts are kept
    and trailing ones dropped. One part gives ``1) A ``; two give ``1) A & 2) B ``; more join all
    but the last with ``, `` and the last with `` & ``. The text always ends with one blank. Null,
    or a text of only separators, gives null.
    """
    parts = split_fields(java_trim(text), sep)
    numbered = F.transform(parts, lambda p, i: F.concat((i + 1).cast("string"), F.lit(") "), p))
    n = F.size(numbered)
    head = F.array_join(F.slice(numbered, 1, F.greatest(n - 1, F.lit(1))), ", ")
    last = F.element_at(numbered, F.greatest(n, F.lit(1)))
    return (
        F.when(parts.isNull() | (n == 0), F.lit(None).cast("string"))
        .when(n == 1, F.concat(last, F.lit(" ")))
        .otherwise(F.concat(head, F.lit(" & "), last, F.lit(" ")))
    )
