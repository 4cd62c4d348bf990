"""Split a CSV line into cells, distinguishing empty strings from missing cells.

``from_csv`` requires a fixed number of columns and cannot report an unclosed quote, so it is
unsuitable for files with varying schemas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from offerlake.functions.text import as_column

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_QUOTED_CELL = rf'(?s)^"({_QUOTED_TEXT})"(.*)'
_REST_OF_RECORD = rf'^{_QUOTED_TEXT}"(?:,{_CELL})*+'


def has_unclosed_quote(line: Column | str) -> Column:
    """Return true if the line contains a quoted cell with no closing quote."""
    line = as_column(line)
    return line.contains('"') & ~line.rlike(rf"^{_CELL}(?:,{_CELL})*+\z")


def closes_multiline_record(line: Column | str) -> Column:
    """Return true if the line can close a quoted cell from an earlier line and end the record."""
    line = as_column(line)
    return line.contains('"') & line.rlike(rf"{_REST_OF_RECORD}\r?\z")


def continues_open_record(line: Column | str) -> Column:
    """Return true if the line can both start and end inside a quoted cell."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(
        rf'(?:{_REST_OF_RECORD},"|^){_QUOTED_TEXT}\z'
    )


def split_cells(line: Column | str) -> Column:
    """Split a well-formed line into cells. Quoted cells may contain commas and doubled quotes."""
    line = as_column(line)
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL})"))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
