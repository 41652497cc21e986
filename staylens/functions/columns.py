"""Column-level building blocks shared by the operators.

Every helper returns a Spark ``Column`` built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation; none of them runs Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the double value itself.

    Spark's ``round`` goes through a decimal rendering (1.005 -> 1.01) while
    most engines round the binary value (1.005 -> 1.0); this form gives the
    same answer as ``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`` anywhere.
    """
    x = col_of(c).cast("double")
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def clean_money(c: str | Column, label: str = "price") -> Column:
    """Parse money text such as ``$1,234.00`` into a double.

    ``$`` and ``,`` are removed and null stays null. What is left must be an
    optional minus, digits and an optional decimal part; any other text fails
    the job instead of silently becoming null or some other number.
    """
    raw = col_of(c)
    stripped = F.btrim(F.translate(raw, "$,", ""))
    return (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(stripped.rlike(r"^-?[0-9]+(\.[0-9]*)?$"), stripped.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {label}: "), raw)).cast("double"))
    )


def clean_flag(c: str | Column) -> Column:
    """``t`` -> true, ``f`` -> false, anything else (``T``, blanks, null) -> null."""
    x = col_of(c)
    return F.when(x == F.lit("t"), F.lit(True)).when(x == F.lit("f"), F.lit(False))


def strict_date(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A date only when the text is exactly ``yyyy-MM-dd`` and a real day."""
    x = col_of(c).cast("string")
    shaped = x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_timestamp(x, F.lit(pattern)).cast("date"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is zero or either side is null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def amenity_count(c: str | Column) -> Column:
    """Count items in list-like text such as ``["Wifi", "TV, cable"]``.

    Brackets and double quotes are removed and the text is split on every
    comma, so an item holding a comma counts twice; pieces that are empty
    after trimming white space are not counted and null counts as 0.
    """
    pieces = F.split(F.translate(col_of(c), '[]"', ""), ",", -1)
    kept = F.filter(pieces, lambda p: ~p.rlike(r"(?U)^\s*$"))
    return F.coalesce(F.size(kept).cast("bigint"), F.lit(0).cast("bigint"))


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(col_of(c)).isin(1, 7)


def pct(num: str | Column, den: str | Column) -> Column:
    """num * 100 / den in double arithmetic, null when den is 0."""
    return F.try_divide(col_of(num).cast("double") * F.lit(100.0), col_of(den).cast("double"))
