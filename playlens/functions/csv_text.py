"""Expressions that split CSV text in a column and parse its fields into typed values.

`from_csv` requires one record per row and the same column order in every row. Exports arrive as
whole files, each with its own header, so they are split with regular expressions instead. The
quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from playlens.functions.numeric import is_finite

BYTE_ORDER_MARK = "\ufeff"

_QUOTED = r'"(?:[^"]++|"")*+"?+'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_PLAIN}"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_CONTENT = r'\A"((?:[^"]++|"")*+)"?'
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?Z?\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header included, skipping empty lines and a byte-order mark."""
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return regexp_extract_all(body, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_replace(field, _QUOTED_CONTENT, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)


def parse_number(field: Column) -> Column:
    """Parse a finite number with optional sign, exponent and space padding; null if invalid."""
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL) & is_finite(number), number)


def parse_time(field: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp; null if invalid."""
    return when(field.rlike(_TIME), field.try_cast("timestamp_ntz"))


def parse_iso_time(field: Column) -> Column:
    """Parse like `parse_time`, also accepting `T`, fractional seconds and a trailing `Z`.

    No time zone conversion is applied.
    """
    return when(field.rlike(_ISO_TIME), field.try_cast("timestamp_ntz"))


def parse_flag(field: Column) -> Column:
    """Parse a case-insensitive `true` or `false`; null if invalid."""
    return when(field.rlike(r"(?i)\A(?:true|false)\z"), field.try_cast("boolean"))
