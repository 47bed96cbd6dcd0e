"""Column builders for the text fields of the raw sheets.

Sheets arrive with every field as a string. These helpers turn the tokens
spreadsheets and CSV exports use for "no value" into NULL, strip Unicode
white space, read lenient decimal numbers and title-case species names. All
are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing": the default NA strings of common CSV
# readers (empty field, NA, N/A, null, None, NaN, #N/A and friends).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters that count as white space when stripping a field: ASCII
# blanks and separators plus the Unicode space characters (no-break space,
# the en/em spaces, line and paragraph separators, ideographic space).
_WS = (r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
       r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_OUTER_WS = rf"^[{_WS}]+|[{_WS}]+$"

# A plain decimal number, optionally signed, with an optional exponent,
# possibly surrounded by white space (captured without it).
_PADDED_DECIMAL = (rf"^[{_WS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                   rf"[{_WS}]*$")

_PLAIN_DECIMAL = r"^[+-]?[0-9]*\.?[0-9]+\z"

# Cased letters (upper, lower, title case); anything else separates words
# when title-casing.
_LETTER_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(c: Column, f: Callable[[Column], Column]) -> Column:
    """``f(c)`` with ``c`` worked out once, however often ``f`` uses it.

    This also keeps the code that Spark generates for a sheet of many fields short
    enough for the JVM to compile; longer code runs several times slower.
    """
    return F.transform(F.array(c), f)[0]


def null_if_missing(c) -> Column:
    """NULL when the field equals one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _edge_within(c: Column, place: int, low: str, high: str) -> Column:
    """Whether the first (1) or last (-1) character lies in an ASCII range; false for empty text."""
    return F.substring(c, place, 1).between(low, high)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Text that starts and ends with a printable ASCII character is returned as it is.
    """
    c = col_of(c)
    bare = _edge_within(c, 1, "!", "~") & _edge_within(c, -1, "!", "~")
    return F.when(bare, c).otherwise(F.regexp_replace(c, _OUTER_WS, ""))


def is_blank(c) -> Column:
    """True when the value is NULL or only white space (never NULL)."""
    c = col_of(c)
    return c.isNull() | (~_edge_within(c, 1, "!", "~") & (F.regexp_replace(c, _OUTER_WS, "") == ""))


def to_number(c) -> Column:
    """Read a decimal number after stripping; anything else gives NULL.

    Plain digits with at most a sign and a point skip the slower pattern.
    """
    c = col_of(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c).otherwise(F.regexp_extract(c, _PADDED_DECIMAL, 1)).try_cast("double")


def is_non_numeric(c) -> Column:
    """True for a present, non-missing value that does not read as a number."""
    c = col_of(c)
    return (c.isNotNull() & ~c.isin(*MISSING_TOKENS)
            & to_number(c).isNull())


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the rest.

    ``initcap`` only splits on spaces, so "red-tailed hawk" would keep a
    lower-case "t"; splitting into letter and non-letter runs fixes that. Names
    of ASCII letters and spaces alone don't need it.
    """
    def cased(c: Column) -> Column:
        runs = F.transform(F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1), lambda r: F.concat(
            F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        return F.when(c.rlike("^[A-Za-z ]*$"), F.initcap(c)).otherwise(F.array_join(runs, ""))

    return once(col_of(c), cased)
