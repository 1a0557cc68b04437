"""Single-line CSV parsing: quotes are escaped by doubling, and backslashes are literal.

Spark's CSV parser silently accepts malformed quoting, drops NUL characters and carries the rest
of a line after U+FFFF into the next record. Exports contain unsanitized input, so lines are instead
validated and split with string functions, which keeps a malformed line from affecting others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so matching is linear in the length of the line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.ltrim(text) == ""


def has_malformed_quotes(line: Column) -> Column:
    """Return whether any field starts with a double quote but is not fully enclosed in quotes."""
    return line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN)


def starts_with_field(line: Column, value: str) -> Column:
    """Return whether the first field of a well-formed line equals `value`, quoted or not."""
    quoted = f'"{value}"'
    return (
        line.isin(value, quoted)
        | line.startswith(f"{value},")
        | line.startswith(f"{quoted},")
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of raw fields, preserving quotes and empty fields."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote(field: str) -> Column:
    """Unquote and unescape the column `field`, an element of `split_fields`; null if empty."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    text = f"""if(startswith({field}, '"'), {unescaped}, {field})"""
    return F.expr(f"""if({field} IN ('', '""'), NULL, {text})""")
