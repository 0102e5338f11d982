"""Column expressions for parsing a single CSV line.

Uploads cannot use ``from_csv``: it requires one schema for all lines, whereas each uploaded file
has its own header, and it repairs malformed lines that must be reported instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
NULL_STRINGS = ("", "NA", "N/A", "NaN", "nan", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def has_balanced_quotes(line: Column) -> Column:
    """Return true if the line has an even number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 0


def split_fields(line: Column) -> Column:
    """Split the line into unquoted fields, without trimming whitespace."""
    uses_quoting = line.contains('"') & has_balanced_quotes(line)
    return F.when(
        uses_quoting, F.transform(_split_raw_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def drop_fields(line: Column, positions: Column) -> Column:
    """Remove the fields at the given zero-based positions, preserving the quoting of the rest."""
    remaining_fields = F.filter(
        _split_raw_fields(line),
        lambda _, position: ~F.array_contains(positions, position),
    )
    return F.when(F.size(positions) == 0, line).otherwise(
        F.array_join(remaining_fields, ",")
    )


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it is one of ``NULL_STRINGS``."""
    return F.when(~field.isin(*NULL_STRINGS), field)


def parse_finite_double(field: Column) -> Column:
    """Parse the field as a double; return null unless it is a finite decimal with no surrounding whitespace."""
    number = field.try_cast("double")
    return F.when(
        field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )
