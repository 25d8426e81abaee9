"""Parse CSV records and fields from a string column.

Spark's CSV reader requires one schema for all files and `from_csv` parses single records with a
fixed field count, while an archive stores whole files that each have their own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

from wickyard.functions.logic import ColumnOrName, to_column

# Possessive quantifiers keep matching linear and avoid recursion on long inputs.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?!")'
RECORD_PATTERN = rf"{_LINE_WITHOUT_QUOTES}|(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def as_chunks(files_df: DataFrame) -> DataFrame:
    """Represent each whole file as a single chunk. Input that is already chunked is returned unchanged."""
    if "first_record" in files_df.columns:
        return files_df
    return files_df.withColumns(
        {
            "first_record": lit(0),
            "header_record": regexp_substr("content", lit(RECORD_PATTERN)),
        }
    )


def extract_records(content: ColumnOrName) -> Column:
    """Extract a file's records, including the header. Blank lines are skipped; quoted fields may span lines."""
    return regexp_extract_all(content, lit(RECORD_PATTERN), 0)


def parse_header(content: ColumnOrName) -> Column:
    """Parse the fields of a file's first record, or return null if it has no records."""
    return parse_fields(regexp_substr(content, lit(RECORD_PATTERN)))


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD})"), 1
    )
    return when(to_column(record).contains('"'), quote_aware_fields).otherwise(
        split(record, ",")
    )


def parse_fields(record: ColumnOrName) -> Column:
    """Parse a record into unquoted field values, without trimming whitespace."""
    return when(
        to_column(record).contains('"'), transform(split_raw_fields(record), unquoted)
    ).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. Quotes are literal unless the field starts with one."""
    inner = regexp_replace(field, f'^"({_QUOTED_TEXT})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def find_column_index(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the first header field equal to `name`, or -1 if not found."""
    return array_position(header, name).cast("int") - 1


def field_at(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))
