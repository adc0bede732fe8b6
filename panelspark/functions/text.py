"""Column expressions for text, numbers-as-text and lenient parsing.

All helpers return built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.config import TRIM_CHARS

ColumnOrName = Column | str

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnOrName) -> Column:
    """Remove spaces, tabs, CR and LF from both ends (not other Unicode spaces)."""
    return F.btrim(col(c), F.lit(TRIM_CHARS))


def normalize_text(c: ColumnOrName) -> Column:
    """Trim ordinary whitespace; '', 'NA' and '<NA>' become null. Case is kept."""
    t = trim_ws(c)
    return F.when(~t.isin("", "NA", "<NA>"), t)


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is null or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def parse_decimal(c: ColumnOrName) -> Column:
    """Whitespace-trimmed text read as a number when it is an optional sign, digits and an
    optional fraction; anything else is null. Guards ``try_cast`` which accepts '1d'."""
    t = trim_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_answer(c: ColumnOrName) -> Column:
    """Like :func:`parse_decimal`, but a letter code such as 'A3' reads as 3."""
    t = trim_ws(c)
    body = F.regexp_extract(t, r"^A?([+-]?[0-9]+(\.[0-9]+)?)$", 1)
    return F.when(body != F.lit(""), body.try_cast("double"))


def answer_number(value: ColumnOrName, label: ColumnOrName) -> Column:
    """The numeric answer: the stored value, else the label read as a (letter) number."""
    return F.coalesce(col(value), parse_answer(label))


def digits_to_long(c: ColumnOrName) -> Column:
    """Whitespace-trimmed text that is all ASCII digits, as a bigint; else null."""
    t = trim_ws(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("long"))


def number_as_text(c: ColumnOrName) -> Column:
    """Print a number the way a person writes it: 25.0 as '25', 1.5 as '1.5'."""
    c = col(c)
    as_long = c.try_cast("long")
    return F.when(c.isNull(), None).when(
        (as_long.isNotNull()) & (as_long.try_cast("double") == c), as_long.cast("string")
    ).otherwise(c.cast("string"))


def free_text_age(text: ColumnOrName, year: ColumnOrName) -> Column:
    """Whole years from a typed age.

    Split on '/', take the first part holding 'god' (a local word for years) in any case,
    else the first part; take its first run of ASCII digits. Four digits from 1900 to the
    submission year are a birth year. Results outside 10..100 are null.
    """
    parts = F.split(col(text), "/")
    with_god = F.filter(parts, lambda p: F.lower(p).contains("god"))
    part = F.coalesce(F.try_element_at(with_god, F.lit(1)), F.try_element_at(parts, F.lit(1)))
    run = F.regexp_extract(part, r"([0-9]+)", 1)
    n = F.when(run != F.lit(""), run.try_cast("long"))
    y = col(year).cast("long")
    birth_year = (F.length(run) == 4) & (n >= 1900) & (n <= y)
    age = F.when(birth_year, y - n).otherwise(n)
    return F.when(age.between(10, 100), age.cast("int"))


# Windows-1256 characters for the bytes 0x80..0xFF, in byte order (from the code page).
_CP1256_UPPER = bytes(range(0x80, 0x100)).decode("cp1256")
_LATIN1_UPPER = bytes(range(0x80, 0x100)).decode("latin-1")
_CP1256_CLASS = "".join("\\x{%04X}" % ord(ch) for ch in _CP1256_UPPER)


def repair_mojibake(c: ColumnOrName) -> Column:
    """Undo UTF-8 bytes that were decoded as Windows-1256.

    ASCII text is returned unchanged. Otherwise each character is mapped back to its
    Windows-1256 byte and the bytes are read as UTF-8; text that is not encodable in
    Windows-1256, or bytes that are not valid UTF-8, give null.
    """
    c = col(c)
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    encodable = c.rlike("^[\\x00-\\x7F" + _CP1256_CLASS + "]*$")
    as_bytes = F.encode(F.translate(c, _CP1256_UPPER, _LATIN1_UPPER), "ISO-8859-1")
    decoded = F.try_validate_utf8(as_bytes.cast("string"))
    return F.when(c.isNull(), None).when(ascii_only, c).when(encodable, decoded)
