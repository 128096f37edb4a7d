"""E-mail and name masking as built-in column expressions.

All functions count characters as code points, keep case and blanks, and
map NULL to NULL. They compile into Spark's generated code; no Python
worker is involved, except in :func:`apply_string_function`, which exists
to run a caller's own Python function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _at(email: Column) -> Column:
    return F.locate("@", email)


def local_part(email: str | Column) -> Column:
    """Text before the first ``@``; NULL when it would be empty or there is no ``@``."""
    e = _col(email)
    pos = _at(e)
    return F.when(pos > 1, F.substring(e, F.lit(1), pos - 1))


def mask_inner(text: str | Column) -> Column:
    """First character, n - 2 asterisks, last character; n asterisks when n < 3."""
    t = _col(text)
    n = F.char_length(t)
    return F.when(
        n >= 3,
        F.concat(F.substring(t, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(t, -1, 1)),
    ).otherwise(F.repeat(F.lit("*"), n))


def mask_email(email: str | Column) -> Column:
    """Mask the local part of an address and keep everything from the first ``@`` on.

    ``sales@sales.example.org`` gives ``s***s@sales.example.org``; ``a@x.io``
    gives ``*@x.io``. NULL, no ``@`` or an empty local part give NULL. The
    result has the same length and domain as the input.
    """
    e = _col(email)
    pos = _at(e)
    return F.when(
        pos > 1, F.concat(mask_inner(F.substring(e, F.lit(1), pos - 1)), F.substring(e, pos, 1 << 30))
    )


def replace_local_part(email: str | Column, replacement: str = "*") -> Column:
    """Replace every occurrence of the local part in the whole address.

    Occurrences are found left to right without overlap and case-sensitively,
    including any inside the domain. NULL when the local part is empty or
    missing.
    """
    e = _col(email)
    lp = local_part(e)
    return F.when(lp.isNotNull(), F.replace(e, lp, F.lit(replacement)))


def apply_string_function(fn: Callable[[str], str], column: str | Column) -> Column:
    """Apply a caller-supplied ``str -> str`` function to every non-NULL value.

    The function runs in Arrow batches through a pandas UDF, one call per
    value, so its result never depends on row order or partitioning. Prefer
    the built-in expressions above wherever they express the transformation.
    """

    @F.pandas_udf("string")
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v), na_action="ignore")

    return _apply(_col(column))
