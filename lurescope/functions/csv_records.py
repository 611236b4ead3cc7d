"""Parse CSV records with any field count. `from_csv` needs a fixed schema, which ragged feeds lack."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def _unquote(cell: Column) -> Column:
    quoted_pattern = f'^"({_QUOTED_CONTENT})"?'
    content = F.replace(
        F.regexp_extract(cell, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(content, F.regexp_replace(cell, quoted_pattern, ""))
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields. An unclosed quote extends to the end of the record."""
    record = F.rtrim(line, F.lit("\r\n"))
    field_pattern = F.lit(f',((?:"{_QUOTED_CONTENT})?+[^,]*+)')
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), field_pattern)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column, starts_inside_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, so the record continues on the next line."""
    closed_field_pattern = f'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
    text = F.concat(F.lit('"'), line) if starts_inside_quotes else line
    return text.rlike(rf'^(?:{closed_field_pattern},)*+"{_QUOTED_CONTENT}\z')


def parse_csv_record(record: Column, schema: str, options: Mapping[str, str]) -> Column:
    """Parse a record that may contain any character with `from_csv`.

    `from_csv` treats an unquoted U+FFFF as a line ending, so such a record's fields are quoted first.
    """

    def quote_field(cell: Column) -> Column:
        escaped = F.replace(cell, F.lit('"'), F.lit('""'))
        return F.when(cell == "", cell).otherwise(
            F.concat(F.lit('"'), escaped, F.lit('"'))
        )

    quoted_record = F.array_join(
        F.transform(parse_csv_fields(record), quote_field), ","
    )
    safe_record = F.when(record.contains("\uffff"), quoted_record).otherwise(record)
    return F.from_csv(safe_record, schema, options)
