"""Parse a column of CSV text into records and fields.

Spark's CSV reader matches columns by position and needs a single schema up front. Each saved result file has its
own header, so files are split into arrays here and their columns are resolved by name afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only a leading quote starts a quoted field. Possessive quantifiers prevent backtracking, keeping matching linear.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,\r\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n]++)*+"


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field."""
    return ~text.rlike(rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping blank lines. Quoted line breaks are preserved."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G{_BLANK_LINES}(?![ \t]*+\z)({_RECORD})"), 1
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field, keeping any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_BODY})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
