"""String expressions for manually maintained lists, response bodies and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_FIELD_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?([^,]*)'


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty. Whitespace-only values count as non-empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def strip_white_space(text: Column | str) -> Column:
    """Strip surrounding whitespace. Unlike ``trim``, this also removes tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_csv_field(line: Column) -> Column:
    """Extract and unquote a CSV line's first field. Quoted fields may contain commas and escaped quotes (``""``)."""
    unescaped = F.replace(
        F.regexp_extract(line, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    unquoted_field = F.concat(
        unescaped, F.regexp_extract(line, _QUOTED_FIELD_PATTERN, 2)
    )
    return F.when(line.startswith('"'), unquoted_field).otherwise(
        F.substring_index(line, ",", 1)
    )


def decode_path(encoded_path: Column | str) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
