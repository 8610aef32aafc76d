"""Column expressions shared by the reports.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import NET

# The two short country spellings the orders report spells out.
COUNTRY_NAMES = {"UK": "United Kingdom", "USA": "United States"}

# Leading or trailing white space as a JavaScript trim() removes it: ASCII
# white space, every Unicode space separator (no-break spaces included) and
# line breaks.
_OUTER_SPACE = r"^[\s\p{Z}\x{0085}\x{FEFF}]+|[\s\p{Z}\x{0085}\x{FEFF}]+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(price="unitprice", qty="qty", discount="discount") -> Column:
    """Exact ``price * qty * (1 - discount)`` as decimal(38,7); null if any factor is null."""
    return (_c(price) * _c(qty) * (F.lit(1) - _c(discount))).cast(NET)


def exact_change(total, earlier) -> Column:
    """Exact ``total - earlier``, null taken as 0."""

    def exact(amount):  # one digit to spare, or the difference would lose its last decimal
        return F.coalesce(_c(amount), F.lit(0)).cast("decimal(37,7)")

    return exact(total) - exact(earlier)


def canonical_country(country="country", mapping: dict[str, str] | None = None) -> Column:
    """Spell out exact short country forms (``UK``, ``USA``); other values unchanged."""
    mapping = COUNTRY_NAMES if mapping is None else mapping
    c = _c(country)
    expr = None
    for short, full in mapping.items():
        expr = F.when(c == short, F.lit(full)) if expr is None else expr.when(c == short, F.lit(full))
    return c if expr is None else expr.otherwise(c)


def display_name(last="lastname", first="firstname") -> Column:
    """``last, first``; null when either part is null (``concat`` keeps nulls)."""
    return F.concat(_c(last), F.lit(", "), _c(first))


def date_text(d) -> Column:
    """A date as ten-character ISO text, ``yyyy-MM-dd``."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def trim_space(text) -> Column:
    """Strip every leading and trailing white-space character, Unicode spaces included."""
    return F.regexp_replace(_c(text), _OUTER_SPACE, "")


def to_double(amount) -> Column:
    return _c(amount).cast("double")


def round_half_up(amount, places: int = 2) -> Column:
    """Round an exact decimal half-up to ``places`` decimals."""
    return F.round(_c(amount).cast(NET), places)


def money_text(amount, prefix: str = "USD ", grouping: bool = False) -> Column:
    """Currency text: ``USD 1234.50`` or, with grouping, ``$1,234.50``.

    Rounds the exact decimal half-up to two places; null stays null.  Without
    grouping a negative amount reads ``USD -12.30``.
    """
    rounded = round_half_up(amount, 2)
    body = F.format_number(rounded, 2) if grouping else rounded.cast("decimal(38,2)").cast("string")
    return F.concat(F.lit(prefix), body)


def zero_if_missing(value) -> Column:
    """A null or NaN amount counts as 0."""
    v = _c(value).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def trend(current, previous) -> Column:
    """``up``, ``down`` or ``flat`` comparing two amounts; null and NaN count as 0."""
    cur, prev = zero_if_missing(current), zero_if_missing(previous)
    return F.when(cur > prev, "up").when(cur < prev, "down").otherwise("flat")


def trend_arrow(mark) -> Column:
    """Arrow shown after an amount: up, down, or nothing for flat."""
    m = _c(mark)
    return F.when(m == "up", "↑").when(m == "down", "↓").otherwise("")


_NUMBER_PREFIX = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def parse_decimal_comma(text) -> Column:
    """Read a number written with a decimal comma: the first ``,`` becomes ``.``,
    then the leading number is read (``'12,5 kg'`` gives 12.5).  Plain numeric
    text is unchanged; text without a leading number gives null."""
    dotted = F.regexp_replace(_c(text).cast("string"), r"^([^,]*),", "$1.")
    number = F.regexp_extract(dotted, _NUMBER_PREFIX, 1)
    return F.when(number != "", number.try_cast("double"))
