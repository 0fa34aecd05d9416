"""Exact ratios, currency rounding and strict number parsing.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType, IntegralType

MAX_RATIO_PLACES = 5


def ratio(
    numerator: str, denominator: str, places: int, half_even: bool = False
) -> Column:
    """Divide two integers or decimals exactly and round once; null for a zero denominator.

    Ties round away from zero, or to the even digit with ``half_even``. Double division misses ties
    such as 1.005, and high-precision decimal division rounds twice. To avoid both, the quotient is
    truncated exactly to ``places + 1`` decimal places and then rounded on the extra digit.
    """
    return expr(ratio_sql(numerator, denominator, places, half_even))


def ratio_sql(
    numerator: str, denominator: str, places: int, half_even: bool = False
) -> str:
    """Build the SQL expression for :func:`ratio`."""
    if not 0 <= places <= MAX_RATIO_PLACES:
        raise ValueError(f"places must be 0 to {MAX_RATIO_PLACES}, not {places}")
    scale_factor = 10 ** (places + 1)
    dividend = f"(CAST({numerator} AS DECIMAL(30, 8)) * {scale_factor})"
    divisor = f"CAST({denominator} AS DECIMAL(30, 8))"
    remainder = f"{dividend} % {divisor}"
    truncated = f"({dividend} - {remainder}) / ({divisor} * {scale_factor})"
    rounded = f"round({truncated}, {places})"
    if half_even:
        rounded = f"if({remainder} = 0, bround({truncated}, {places}), {rounded})"
    return f"CASE WHEN {divisor} <> 0 THEN CAST({rounded} AS DOUBLE) END"


def percent(
    numerator: str, denominator: str, places: int = 2, half_even: bool = False
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded like :func:`ratio`."""
    return ratio(f"100 * ({numerator})", denominator, places, half_even)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null for a zero denominator."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def round_money(amount: str) -> Column:
    """Round an amount to two decimal places for reporting, ties away from zero. Null becomes 0."""
    return expr(round_money_sql(amount))


def round_money_sql(amount: str) -> str:
    """Build the SQL expression for :func:`round_money`."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(18, 2))"


def null_if_not_finite(column: str) -> Column:
    """Map NaN and infinities to null. Spark orders NaN above infinity, so one check covers both."""
    return expr(f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END")


def parse_number(column: str, data_type: DataType) -> Column:
    """Parse a plain decimal string as ``data_type``, returning null if invalid or out of range.

    Rejects whitespace, plus signs, exponents and non-numeric text, and fractions for integer types.
    """
    cast_sql = f"try_cast({column} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        return when(expr(column).rlike(r"^-?[0-9]+\z"), expr(cast_sql))
    return when(
        expr(column).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), null_if_not_finite(cast_sql)
    )
