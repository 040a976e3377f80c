"""Column expressions used across reports: defaults, display texts, matching
keys, time parsing and links. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text becomes null; every other value, spaces included, stays."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def fill_default(c, default) -> Column:
    """The value, unless it is null or empty text; then the default (a literal or Column)."""
    default = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(blank_to_null(c), default)


def fill_defaults(df, defaults: dict):
    """Replace null or empty values of several columns, each with its own default."""
    return df.withColumns({name: fill_default(name, d) for name, d in defaults.items()})


def ascii_lower(c) -> Column:
    """Lower-case A-Z only; accented and other letters stay as they are."""
    return F.translate(col(c), _UPPER, _LOWER)


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(col(c))


def name_key(c, trim: bool = True) -> Column:
    """Matching key of a name: optionally space-trimmed, then A-Z lower-cased."""
    c = col(c)
    return ascii_lower(trim_spaces(c) if trim else c)


def display_name(full_name, username) -> Column:
    """Full name when present and non-empty, else the username."""
    return fill_default(full_name, col(username))


def amount_text(c, prefix: str = "Rs. ") -> Column:
    """Two decimals, no grouping: 'Rs. 1919.00'. Null stays null."""
    c = col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), c.cast("decimal(38,2)").cast("string")))


def grouped_amount_text(c, prefix: str = "Rs ") -> Column:
    """Two decimals with thousands separators: 'Rs 12,345.60'. Null stays null."""
    c = col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.format_number(c.cast("decimal(38,2)"), 2)))


# Payment labels shown to drivers: cash on delivery for method 'Cash', and paid
# by card for anything else.
CASH_LABEL = "(Cash on Delivery)"
CARD_LABEL = "(Paid (Card))"


def payment_label(method) -> Column:
    return F.when(col(method) == F.lit("Cash"), F.lit(CASH_LABEL)).otherwise(F.lit(CARD_LABEL))


# Stored time texts: ISO with 'T' and a final 'Z' (fraction optional),
# 'yyyy-MM-dd HH:mm:ss', or a bare date meaning midnight UTC.
_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_time_text(c) -> Column:
    """One UTC timestamp from the three stored forms; anything else gives null."""
    c = col(c)
    iso = F.try_to_timestamp(F.regexp_replace(c, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"))
    space = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    date = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    return (F.when(c.rlike(_ISO_Z), iso)
            .when(c.rlike(_SPACE), space)
            .when(c.rlike(_DATE), date))


def parse_date_text(c) -> Column:
    """A 'yyyy-MM-dd' text as a date; empty or unreadable text gives null."""
    c = col(c)
    return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_utc_millis(ts) -> Column:
    """A timestamp written as 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def day_label(ts) -> Column:
    """'d/M' without leading zeros, e.g. '3/7'."""
    return F.date_format(col(ts), "d/M")


def day_code(ts) -> Column:
    return F.date_format(col(ts), "yyyyMMdd")


def uri_component(c) -> Column:
    """Percent-encode text as UTF-8 the way a browser encodes a URI component:
    A-Z a-z 0-9 and - _ . ! ~ * ' ( ) stay, every other byte becomes %XX.

    ``url_encode`` already leaves letters, digits and - _ . * alone and writes
    spaces as '+'; a literal '+' is encoded as %2B, so every '+' left in its
    output stands for a space.
    """
    e = F.url_encode(col(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    for code, ch in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.replace(e, F.lit(code), F.lit(ch))
    return e


def map_link(address, base: str) -> Column:
    """Search link for an address; null when the address is null or empty."""
    a = col(address)
    return F.when(blank_to_null(a).isNotNull(), F.concat(F.lit(base), uri_component(a)))


def normalize_timestamps(df, text_cols=(), time_cols=()):
    """Read stored time texts into UTC timestamps (``<col>_ts``) and derive the date,
    'yyyyMMdd' code and 'd/M' label of timestamp columns (``<col>_date``,
    ``<col>_code``, ``<col>_label``)."""
    out = {f"{c}_ts": parse_time_text(c) for c in text_cols}
    for c in time_cols:
        out.update({f"{c}_date": F.to_date(col(c)), f"{c}_code": day_code(c), f"{c}_label": day_label(c)})
    return df.withColumns(out)
