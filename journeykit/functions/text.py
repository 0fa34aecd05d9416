"""Clean manually entered text: tags, course names and missing-value markers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, expr, lit, lower, nullif, when

# Code points with the Unicode White_Space property. Spark's trim() only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheets and export scripts write for missing CSV values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Course values that mean "not answered"; "Select" is the web form's default dropdown option.
COURSE_PLACEHOLDERS = ("", "Select", "nan")

UNMAPPED_CAMPAIGN = "(unmapped)"
UNPAID_CAMPAIGN = "(none)"
UNSPECIFIED_COURSE = "Unspecified"
UNKNOWN_SOURCE = "unknown"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Normalize a name for matching: trim, lowercase and replace null with an empty string."""
    return coalesce(lower(strip(text)), lit(""))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return coalesce(nullif(text, lit("")), lit(default))


def campaign_tag(text: Column | str) -> Column:
    """Trim a campaign tag, mapping blanks to ``UNMAPPED_CAMPAIGN`` so they can be counted."""
    return default_if_empty(strip(text), UNMAPPED_CAMPAIGN)


def course_name(text: Column | str) -> Column:
    """Trim a course name, mapping nulls and placeholders to ``UNSPECIFIED_COURSE``."""
    course = strip(text)
    return when(~course.isin(*COURSE_PLACEHOLDERS), course).otherwise(
        UNSPECIFIED_COURSE
    )


def null_if_missing(column: str) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN {column} NOT IN ({tokens}) THEN {column} END")
