"""Reusable column expressions (all JVM-side built-ins, no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str

# Characters removed from both ends of free text: space and no-break space.
EDGE_SPACES = " \u00a0"

# Text standing in for a missing part of a surrogate key.
NULL_KEY_PART = "<null>"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c: ColumnLike) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast(T.DateType()), "month")


def window_months(start_month: dt.date, end_month: dt.date) -> Column:
    """Array of the first days of every month of an inclusive window."""
    return F.sequence(F.lit(start_month), F.lit(end_month), F.expr("INTERVAL 1 MONTH"))


def months_between_whole(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole months from one first-of-month date to another, as int."""
    return F.months_between(_col(later), _col(earlier)).cast(T.IntegerType())


def zero_if_null(c: ColumnLike, dtype: T.DataType | None = None) -> Column:
    """Replace NULL by zero of the column's type (or of ``dtype``)."""
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    col = _col(c) if dtype is None else _col(c).cast(dtype)
    return F.coalesce(col, zero)


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing spaces and no-break spaces, nothing else."""
    return F.btrim(_col(c), F.lit(EDGE_SPACES))


def trim_blank_to_null(c: ColumnLike) -> Column:
    """Trim edge spaces; an empty result becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def surrogate_key(*cols: ColumnLike) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts read ``<null>``.

    Dates render as ``yyyy-mm-dd`` and integers as decimal digits.
    """
    parts = [F.coalesce(_col(c).cast(T.StringType()), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
