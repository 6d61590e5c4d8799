"""Column expressions to parse and format CSV, for malformed files or files with varying schemas.

A quote starts a quoted field only if a matching quote ends that field. Otherwise it is a literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from touchline.functions.columns import ColumnOrName, column

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV text into records, allowing newlines in quoted fields and skipping empty lines."""
    record_pattern = (
        rf"(?=[^\r\n]){_RECORD_FIELD_PATTERN}(?:,{_RECORD_FIELD_PATTERN})*+"
    )
    return regexp_extract_all(content, lit(record_pattern), 0)


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.like('"%"'), inner)
            .otherwise(field)
        )

    record = column(record)
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    split_fields = transform(split(record, ","), lambda field: when(field != "", field))
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split_fields
    )


def csv_cell(text: Column) -> Column:
    """Escape a string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def format_csv_record(escaped_fields: ColumnOrName) -> Column:
    """Join an array of fields escaped by ``csv_cell`` into a record. Nulls become empty fields."""
    return array_join(escaped_fields, ",", "")
