"""Column expressions shared by every job.

Everything here returns a native ``Column`` so that cleaning stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as padding around exported cells: ASCII whitespace plus
# the no-break space that spreadsheet exports leave behind.
_PAD = "[ \\t\\n\\r\\f\\u000B\\u00A0]"

# Characters dropped when building a bank account key: whitespace and . , - / & '
_ACCOUNT_KEY_DROP = "[ \\t\\n\\r\\f\\u000B\\u00A0.,\\-/&']"

# Cash-group text that marks an originator (payer) line in ledger, bank and deposit remarks.
ORIGINATOR_TOKEN = "ORIG CO NAME"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same padding characters as a plain set, for btrim (no regular expression per row).
_PAD_CHARS = " \t\n\r\f\u000b\u00a0"


def trim_padding(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(_PAD_CHARS))


def normalize_text(c: str | Column, null_as_empty: bool = False) -> Column:
    """Trim padding and upper-case; optionally turn null into ''."""
    out = F.upper(trim_padding(c))
    return F.coalesce(out, F.lit("")) if null_as_empty else out


def is_missing_code(c: str | Column) -> Column:
    """True for a null, blank or 'NAN' code (after trimming, any case)."""
    t = F.upper(trim_padding(c))
    return t.isNull() | (t == "") | (t == "NAN")


def account_key(c: str | Column) -> Column:
    """Exact-match key of a bank account name: upper-cased, whitespace and . , - / & ' removed."""
    return F.regexp_replace(F.upper(_col(c)), _ACCOUNT_KEY_DROP, "")


def entity_key(c: str | Column) -> Column:
    """Punctuation-blind key of a carrier name: ASCII letters and digits only, upper-cased; null gives ''."""
    return F.upper(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^A-Za-z0-9]+", ""))


# Date layouts found in the exports: (shape of the text, parse patterns tried in order).
# Two-digit years ('yy') read as 2000+yy; 'd/M/yyyy' only applies when 'M/d/yyyy'
# is not a real date (first number above 12). Testing the shape first means each
# value is parsed with the one layout it can be, instead of failing through all.
DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", ("yyyy-MM-dd",)),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", ("M/d/yy",)),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", ("M/d/yyyy", "d/M/yyyy")),
    (r"^\d{8}$", ("yyyyMMdd",)),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", ("yyyy/M/d",)),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", ("MMM d, yyyy",)),
)

_TRAILING_TIME = r"[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(\s*[AaPp][Mm])?(\s*([Zz]|UTC|GMT|[+-]\d{2}:?\d{2}))?$"


def parse_mixed_dates(c: str | Column, layouts: tuple = DATE_LAYOUTS) -> Column:
    """Parse a date written in any of the export layouts.

    The text is trimmed, inner runs of spaces are collapsed and any trailing
    time of day, with or without a zone, is ignored. Impossible dates (Feb 30) and other text give null.
    """
    t = F.regexp_replace(F.regexp_replace(trim_padding(c), r"\s+", " "), _TRAILING_TIME, "")
    out = F.lit(None).cast("date")
    for shape, patterns in reversed(layouts):
        out = F.when(t.rlike(shape), F.coalesce(*[F.try_to_date(t, p) for p in patterns])).otherwise(out)
    return out


def parse_amounts(c: str | Column, allow_thousands: bool = False) -> Column:
    """Money text to ``decimal(18,2)``; text that is not a plain signed decimal gives 0.

    With ``allow_thousands`` digit-group commas (``1,234.50``) are accepted.
    Currency signs, blanks, null and other text all give 0.
    """
    t = trim_padding(c)
    plain = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
    grouped = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?$"
    ok = t.rlike(plain)
    if allow_thousands:
        ok = ok | t.rlike(grouped)
        t = F.regexp_replace(t, ",", "")
    return F.coalesce(F.when(ok, t.try_cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)"))


def derive_period(date_col: str | Column) -> tuple[Column, Column]:
    """Integer (year, month) of a date column."""
    d = _col(date_col)
    return F.year(d).alias("year"), F.month(d).alias("month")


def month_name(date_col: str | Column) -> Column:
    """Full English month name, as reports show it."""
    return F.date_format(_col(date_col), "MMMM")


def has_token(c: str | Column, token: str = ORIGINATOR_TOKEN) -> Column:
    """True when the text contains the token (case kept)."""
    return _col(c).contains(token)


def money_total(c: str | Column) -> Column:
    """Exact decimal sum widened to ``decimal(28,2)``; 0 for an empty group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("decimal(28,2)")


def to_total(c: Column) -> Column:
    """Cast a money expression to the report total type ``decimal(28,2)``."""
    return c.cast("decimal(28,2)")
