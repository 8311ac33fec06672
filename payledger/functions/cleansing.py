"""Column expressions that turn raw extract text into typed values.

Every function here maps Column -> Column with Spark's built-in functions,
so the work needs no Python worker. None of them depends on session settings such as ANSI mode: failed
conversions go through ``try_*`` functions or an explicit shape check.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.config import AMOUNT_TYPE, NULL_TOKENS, TYPE_ALIASES

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII separator controls 0x1C-0x1F (all below U+3001).
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
_WS_NOT_SPACE = WS_CHARS.replace(" ", "")

# After the accounting marks are removed an amount must be a plain decimal
# number in ASCII digits: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent.
AMOUNT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ASCII control characters and space: what the decimal cast trims at the ends.
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21)) + chr(0x7F)

# Accepted posting-date shapes, month-first or year-first, each with an
# optional time of day that is dropped.
_TIME = r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"
MDY_SHAPE = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})( {_TIME})?$"
YMD_SHAPE = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})([ T]{_TIME})?$"

# Leading five-digit account code (after outer white space is stripped).
ACCOUNT_SHAPE = r"^([0-9]{5})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(c: Column, rule: Callable[[Column], Column]) -> Column:
    """``rule`` of a value that is computed a single time, however often the rule names it.

    Spark writes a column expression out again wherever it is named. Rules
    that name a cleaned text ten times over, in a filter and in its result,
    would grow into methods too long for the JVM to compile.
    """
    return F.transform(F.array(c), rule)[0]


def strip_ws(c: Column | str) -> Column:
    """Remove outer Unicode white space (tabs and no-break spaces included).

    Plain ``trim`` only removes spaces, which would leave the tabs and
    no-break spaces found in real extracts; trimming a character set is
    much cheaper than a regular expression.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the whole value equals a missing-value token, else the value."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_null_or_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when a value is null or a missing-value token; never null."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def amount_text(c: Column | str) -> Column:
    """Accounting text with outer space stripped, ``(`` as minus, ``$ , )`` removed."""
    return F.translate(strip_ws(c), "($,)", "-")


def parse_amount(c: Column | str) -> Column:
    """Accounting amount text to ``decimal(28,6)``, or null.

    ``($1,234.50)`` gives -1234.50. Text that is not a plain number once the
    marks are gone (``12.5 CR``, ``NaN``, ``1d``, ``(-5)``) gives null, as
    does a value too large for the type. Rounds half-up at six places.
    """
    return once(amount_text(c), _plain_amount)


def _plain_amount(t: Column) -> Column:
    """The number that :func:`amount_text` left, or null."""
    # On ASCII text the decimal cast accepts exactly AMOUNT_SHAPE once it has
    # dropped control characters at the ends; it also reads non-ASCII digits.
    # Requiring ASCII and no control character at either end is therefore
    # exact, and much cheaper than matching the regex.
    plain = (F.octet_length(t) == F.length(t)) & (F.btrim(t, F.lit(_CONTROL_CHARS)) == t)
    scientific = t.contains("e") | t.contains("E")
    return F.when(plain & scientific, _scientific_amount(t)).when(plain, t.try_cast(AMOUNT_TYPE))


def _scientific_amount(t: Column) -> Column:
    """A number with an exponent, or null; no exponent, however large, reaches the cast unless it can matter.

    The cast writes the number out in full, which takes long or fails for
    huge exponents. A text of n characters holds a value below 10^n that is
    a multiple of 10^-n, so an exponent under -(n + 7) rounds it to zero and
    one over n + 22 makes it too large for the type, unless all digits are 0.
    """
    exponent = F.regexp_extract(t, "[eE][+-]?0*([0-9]*)$", 1)
    size = F.when(F.length(exponent) > 9, 999_999_999).otherwise(F.coalesce(exponent.try_cast("int"), F.lit(0)))
    small = t.rlike("[eE]-")
    significand = F.substring_index(F.substring_index(t, "e", 1), "E", 1)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.when(
        t.rlike(AMOUNT_SHAPE),
        F.when((F.translate(significand, "+-.0", "") == "") | (small & (size > F.length(t) + 7)), zero)
        .when(small | (size <= F.length(t) + 22), t.try_cast(AMOUNT_TYPE)),
    )


def amount_or_zero(c: Column | str, numeric: bool = False) -> Column:
    """Like :func:`parse_amount`, but an unreadable amount counts as zero.

    ``numeric`` says the column already holds numbers; they are only cast.
    """
    value = _col(c).cast(AMOUNT_TYPE) if numeric else parse_amount(c)
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))


def parse_posting_date(c: Column | str) -> Column:
    """Posting-date text to a date, dropping any time of day; else null.

    Accepts ``M/D/YYYY`` and ``YYYY-M-D`` (one- or two-digit month and day),
    each optionally followed by a time ``H:MM[:SS]`` (after ``T`` or a space
    for the year-first form). Day-first text is never guessed, and a day that
    does not exist gives null.
    """
    return once(strip_ws(c), _day_of_text)


def _day_of_text(s: Column) -> Column:
    """The date a stripped text denotes, or null."""

    def day(y: Column, m: Column, d: Column) -> Column:
        # An impossible day (2025-02-30) gives null rather than an error.
        midnight = F.try_make_timestamp_ntz(
            y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)
        )
        return midnight.cast("date")

    # Once the shape is checked, plain substring cuts find the numbers; that
    # is far cheaper than extracting regex groups.
    mdy = day(
        F.substring(F.substring_index(s, "/", -1), 1, 4),
        F.substring_index(s, "/", 1),
        F.substring_index(F.substring_index(s, "/", 2), "/", -1),
    )
    ymd_day = F.substring_index(F.substring_index(F.substring_index(s, "-", -1), " ", 1), "T", 1)
    ymd = day(F.substring(s, 1, 4), F.substring_index(F.substring_index(s, "-", 2), "-", -1), ymd_day)
    return F.when(s.rlike(MDY_SHAPE), mdy).when(s.rlike(YMD_SHAPE), ymd)


def account_code(c: Column | str) -> Column:
    """Leading five ASCII digits of the account text as an int, else null.

    Leading white space is skipped and nothing after the digits is checked,
    so ``211090 Reserve`` gives 21109.
    """
    digits = F.regexp_extract(strip_ws(c), ACCOUNT_SHAPE, 1)
    return F.nullif(digits, F.lit("")).cast("int")


def normalise_type(c: Column | str) -> Column:
    """Trim, lower-case and collapse inner white-space runs to one space.

    Every white-space character first becomes a space (a character mapping);
    only values that then hold a double space need the regex.
    """
    spaced = F.translate(F.lower(strip_ws(c)), _WS_NOT_SPACE, " " * len(_WS_NOT_SPACE))
    return once(spaced, lambda s: F.when(s.contains("  "), F.regexp_replace(s, "  +", " ")).otherwise(s))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value recoding; values without an entry pass through."""
    c = _col(c)
    if not mapping:
        return c
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, dst) if out is None else out.when(c == src, dst))
    return out.otherwise(c)


def canonical_type(c: Column | str, aliases: Mapping[str, str] = TYPE_ALIASES) -> Column:
    """Normalised transaction type recoded through the alias list."""
    return once(normalise_type(c), lambda name: recode(name, aliases))


# --- the same rules for single values handed in by a caller ---------------

_PY_MDY = re.compile(MDY_SHAPE)
_PY_YMD = re.compile(YMD_SHAPE)


def parse_date_value(value) -> datetime.date | None:
    """Parse one bound as :func:`parse_posting_date` parses a column.

    Dates pass through and datetimes lose their time of day. Returns None
    for anything unreadable.
    """
    if value is None:
        return None
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    s = str(value).strip()
    m = _PY_MDY.match(s)
    if m:
        y, mo, d = int(m.group(3)), int(m.group(1)), int(m.group(2))
    else:
        m = _PY_YMD.match(s)
        if not m:
            return None
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return datetime.date(y, mo, d)
    except ValueError:
        return None
