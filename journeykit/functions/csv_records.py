"""Parse individual CSV records whose schema is not known in advance."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches one RFC 4180 field: either quoted, with inner quotes doubled, or unquoted. Possessive
# quantifiers keep matching linear in time and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def parse_csv_fields(line: Column | str) -> Column:
    """Parse a line into unquoted fields, or null if it is not a single well-formed CSV record.

    ``from_csv`` is unsuitable here: it needs the field count up front, and it silently repairs
    malformed quotes instead of rejecting the line.
    """
    terminated_line = concat(line, lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z")
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1)
    # Fast path: most lines have no quotes or line breaks, and a plain split is several times faster.
    special_char_checks = [contains(line, lit(char)) for char in '"\r\n']
    return when(~reduce(or_, special_char_checks), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
