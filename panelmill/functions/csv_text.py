"""Parse CSV text stored in a column.

``from_csv`` parses a single record with a fixed schema. A response body contains many records and
its own header, so it is split with the regexes below. They use possessive quantifiers, so matching
takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
# An opening quote must start a field, and CR terminates a record only when followed by LF.
_OPENING_QUOTE = rf'"(?<=[,\n]"|\A"|{_BYTE_ORDER_MARK}")'
_RECORD = rf'(?:{_BYTE_ORDER_MARK})?+((?:[^"\r\n]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|"|\r(?!\n))++)'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?+[^,]*)'


def split_records(body: Column) -> Column:
    """Split a body into non-empty records, header first, without line terminators."""
    return F.regexp_extract_all(body, F.lit(_RECORD), 1)


def first_record(body: Column) -> Column:
    """Return the header record, or an empty string if the body has no records."""
    return F.regexp_extract(body, _RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = F.regexp_extract(field, f'"({_QUOTED_CONTENT})', 1)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_at(fields: Column, index: Column) -> Column:
    """Return the unquoted field at zero-based ``index``, or null if it is missing or empty."""
    field = F.get(fields, index)
    return F.when(~field.isin("", '"', '""'), unquote(field))


def column_names(header: Column) -> Column:
    """Parse unquoted names from :func:`first_record` output. Return null if there is no header."""
    return F.when(header != "", F.transform(split_fields(header), unquote))
