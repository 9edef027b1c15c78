"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Money stays decimal through every sum; averages and ratios are
computed as ``double(exact sum) / exact divisor``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.sources.schema import split_ddl

def is_live() -> Column:
    """Order status is not Cancelled."""
    return F.col("status") != F.lit("Cancelled")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity="quantity", unit_price="unit_price", discount="discount_percent") -> Column:
    """quantity × unit_price × (100 − discount) / 100, rounded half up to 2 places on the line.

    Null when any input is null. Rounding happens per line, before any sum.
    """
    q, p, d = col_of(quantity), col_of(unit_price), col_of(discount)
    raw = q.cast("decimal(10,0)") * p * (F.lit(100) - d) / F.lit(100)
    return F.round(raw, 2).cast("decimal(12,2)")


def gross_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity × unit_price, with no discount (decimal)."""
    return col_of(quantity).cast("decimal(10,0)") * col_of(unit_price)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as double; 0 when the divisor is 0 or null or the quotient is null."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def mean(c: Column | str) -> Column:
    """Exact mean: double(sum) / count of non-null values (null when none)."""
    x = col_of(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def pct_rounded(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den × 100 rounded half up to ``places`` as double; null on a zero divisor."""
    return ratio_rounded(num, den, places, 100)


def ratio_rounded(num: Column | str, den: Column | str, places: int = 2, times: int = 1) -> Column:
    """num / den × ``times`` rounded half up once, from whole numbers; null on a zero divisor."""
    n = (col_of(num).cast("decimal(26,4)") * 10_000).cast("decimal(26,0)")
    d = (col_of(den).cast("decimal(26,4)") * 10_000).cast("decimal(26,0)")
    doubled = F.abs(n) * F.lit(2 * times * 10**places).cast("decimal(10,0)") + F.abs(d)
    whole = F.call_function("div", doubled, F.abs(d) * F.lit(2).cast("decimal(1,0)"))
    return F.when(d != 0, F.signum(n) * F.signum(d) * whole / 10**places)


def month_start(ts: Column | str = "order_date") -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def week_start(ts: Column | str = "order_date") -> Column:
    """Monday of the timestamp's week, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "week")


def quarter_start(ts: Column | str = "order_date") -> Column:
    return F.trunc(F.to_date(col_of(ts)), "quarter")


def year_start(ts: Column | str = "order_date") -> Column:
    return F.trunc(F.to_date(col_of(ts)), "year")


PERIOD_TRUNC = {"day": None, "week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def period_start(ts: Column | str, period: str) -> Column:
    """Start date of the day, week (Monday), month, quarter or year holding ``ts``."""
    if period not in PERIOD_TRUNC:
        raise ValueError(f"unknown period {period!r}; use one of {sorted(PERIOD_TRUNC)}")
    d = F.to_date(col_of(ts))
    unit = PERIOD_TRUNC[period]
    return d if unit is None else F.trunc(d, unit)


#: White space as it surrounds typed text: blanks, tabs, line breaks and the no-break space.
WHITE_SPACE = " \t\n\x0b\x0c\r\u00a0"


def strip(text: Column | str) -> Column:
    """The text without white space at its ends."""
    return F.trim(col_of(text), F.lit(WHITE_SPACE))


def full_name(first="first_name", last="last_name") -> Column:
    """first || ' ' || last (null when either part is null)."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def tier_label(
    value: Column | str,
    ladder: Sequence[tuple[float, str]],
    default: str,
    inclusive: bool = True,
) -> Column:
    """First-match threshold ladder, highest bound first; null takes the default.

    ``inclusive`` chooses ``>=`` against ``>``.
    """
    v = col_of(value)
    expr = None
    for bound, label in ladder:
        cond = v >= F.lit(bound) if inclusive else v > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def ts_literal(value) -> Column:
    """A timestamp-without-zone literal from a string, date or datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Whole days from the date of ``start_ts`` to the date of ``end_ts``."""
    return F.datediff(F.to_date(col_of(end_ts)), F.to_date(col_of(start_ts)))


def conform(df, ddl: str):
    """Select the columns of ``ddl`` in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in split_ddl(ddl)])


def attach_row(df, one_row):
    """Add the columns of a one-row DataFrame to every row of ``df``, as one scalar subquery.

    The one-row result is computed once and read as a value; no join (and no
    cartesian product) is planned.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(*df.columns, *[F.col("_row")[c].alias(c) for c in cols])


def one_row(spark, *frames):
    """A single row holding the columns of several one-row aggregates."""
    out = spark.range(1).select(F.lit(1).alias("_one"))
    for f in frames:
        out = attach_row(out, f)
    return out.drop("_one")
