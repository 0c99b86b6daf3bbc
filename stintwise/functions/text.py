"""Parse strings from feeds and saved files into typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept strings such as "27.3d" or "NaN", so each cast is guarded by one of these patterns.
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits `data_type`, allowing a sign and surrounding spaces. "3.0" is rejected."""
    return F.when(text.rlike(rf"\A *{_INTEGER} *\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(
        text.rlike(rf"\A *{_DECIMAL}{_EXPONENT} *\z"), text.try_cast("double")
    )


def parse_whole_number(text: Column, data_type: str) -> Column:
    """Parse an integer that may be formatted as a float, such as "30.0"."""
    return F.regexp_extract(text, rf"\A *({_INTEGER})(?:\.0*)? *\z", 1).try_cast(
        data_type
    )


def parse_lap_time(text: Column) -> Column:
    """Parse "M:S" or "H:M:S" into seconds. Each part may be signed or padded. H and M are 32-bit integers."""
    with_hours = F.concat(F.lit("0:"), text)

    def parse_part(index_from_end: int, data_type: str) -> Column:
        return F.substring_index(
            F.substring_index(with_hours, ":", -index_from_end), ":", 1
        ).try_cast(data_type)

    is_well_formed = text.rlike(rf"\A(?: *{_INTEGER} *:){{1,2}} *{_DECIMAL} *\z")
    return F.when(
        is_well_formed,
        parse_part(3, "int") * 3600.0
        + parse_part(2, "int") * 60.0
        + parse_part(1, "double"),
    )


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with `schema` into a map, under the key `document`. Use the result only if `is_valid_json` is true.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text is wrapped as the
    first member of an outer object, followed by a sentinel key that the text cannot contain.
    """
    wrapped = F.concat(
        F.lit('{"document":'), text, F.lit(',"'), _end_marker(text), F.lit('":null}')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, f"map<string, struct<{schema}>>", strict_options)


def is_valid_json(text: Column, parsed: Column) -> Column:
    """Check whether `parse_json` found exactly one well-formed value in the text."""
    return F.map_keys(parsed).eqNullSafe(F.array(F.lit("document"), _end_marker(text)))


def _end_marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def normalise_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(name))
