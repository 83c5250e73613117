"""Expressions for parsing and validating the lines of a tab-separated manifest."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField

from voxmill.schemas import MANIFEST

# Possessive quantifiers keep long fields from overflowing the stack.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^\t]*+)'
_LEADING_FIELDS_PATTERN = rf"\A(?:{_COMPLETE_FIELD_PATTERN}\t)*+"
# Matches a quoted or unquoted field and its trailing tab, anchored to the end of the previous match.
_FIELD_PATTERN = rf"\G({_COMPLETE_FIELD_PATTERN})\t"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TRUE_FLAGS = ("1", "1.0")
_FALSE_FLAGS = ("0", "0.0")


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them.

    Returns null if a quoted field is not closed immediately before a tab or the end of the line.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_PATTERN))
    return F.when(~line.contains('"'), F.split(line, "\t")).when(
        F.array_join(fields, "\t") == line, F.transform(fields, unquote)
    )


def get_quote_transitions(line: Column) -> Column:
    """Return a line's quote state transitions for parsing multiline fields, or null if it has no quotes.

    ``opens`` is true if the line, parsed as the start of a record, ends inside a quoted field. Parsed as the
    continuation of a quoted field, the line either ends inside quotes (``stays_open``) or completes the record
    (``closes``). If both are false, it is not a valid continuation.
    """
    unclosed_pattern, complete_pattern = (
        rf"{_LEADING_FIELDS_PATTERN}{last_field}\z"
        for last_field in (_UNCLOSED_FIELD_PATTERN, _COMPLETE_FIELD_PATTERN)
    )
    continuation = F.concat(F.lit('"'), line)
    transitions = F.struct(
        line.rlike(unclosed_pattern).alias("opens"),
        continuation.rlike(unclosed_pattern).alias("stays_open"),
        continuation.rlike(complete_pattern).alias("closes"),
    )
    return F.when(line.contains('"'), transitions)


def is_empty_or_header(fields: Column) -> Column:
    """Return true for empty lines and header rows."""
    return fields.eqNullSafe(F.lit([""])) | fields.eqNullSafe(F.lit(MANIFEST.names))


def get_record_error(fields: Column) -> Column:
    """Validate fields against the manifest schema and return the first error code, or null if they are valid."""
    error = F.when(fields.isNull(), "bad_quotes").when(
        F.size(fields) != len(MANIFEST), "wrong_field_count"
    )
    for position, field in enumerate(MANIFEST):
        raw_value = F.get(fields, position)
        if field.dataType == DoubleType():
            error = error.when(
                (raw_value != "") & ~raw_value.rlike(_DECIMAL_PATTERN),
                f"bad_{field.name}",
            )
        elif field.dataType == BooleanType():
            error = error.when(
                ~raw_value.isin("", *_TRUE_FLAGS, *_FALSE_FLAGS), f"bad_{field.name}"
            )
    return error


def cast_field(raw_value: Column, field: StructField, strict: bool = False) -> Column:
    """Cast a raw string to the field's type, treating an empty string as null.

    A failed cast returns null, or raises an error if ``strict`` is set.
    """
    cast = raw_value.cast if strict else raw_value.try_cast
    value = (
        raw_value.isin(*_TRUE_FLAGS)
        if field.dataType == BooleanType()
        else cast(field.dataType)
    )
    return F.when(raw_value != "", value).alias(field.name)
