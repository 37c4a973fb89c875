"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.

Money is summed as ``DECIMAL(18,2)``: the inputs carry at most two decimals,
so decimal sums are exact and independent of partition order, which keeps
rounded cents and ranks stable however the data is split.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact types for sums of money (two decimals) and of coordinates.
MONEY = "decimal(18,2)"
COORD = "decimal(30,15)"

# Latin letters that have no decomposition into a plain letter and a mark, and their plain forms.
STROKED = "øđłħŧıØĐŁĦŦ"
UNSTROKED = "odlhtiODLHT"

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, Ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = "".join(
    chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Funnel stages of the clickstream, in funnel order.
FUNNEL_STAGES = ("view", "addtocart", "transaction")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r(c, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals and return a double.

    The value is first fixed at 12 decimals, which removes binary noise from
    double arithmetic (2064.37 / 14 is 147.45499999999998 as a double, but
    147.455 exactly), then rounded HALF_UP.
    """
    return F.round(col(c).cast("decimal(38,12)"), digits).cast("double")


def money(c) -> Column:
    """A money column as an exact two-decimal number."""
    return col(c).cast(MONEY)


def as_double(c) -> Column:
    return col(c).cast("double")


def ratio(num, den) -> Column:
    """``num / den`` or NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num), col(den))


def pct(num, den) -> Column:
    """``num x 100 / den`` as a double, NULL on a zero denominator."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def epoch_ms_to_ntz(c) -> Column:
    """Epoch milliseconds (UTC) to a zone-free timestamp keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", col(c), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def strip(c) -> Column:
    """Remove outer white space (any Unicode white space), keeping inner
    spaces; a plain character trim, cheaper per row than a regular expression."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def without_marks(c) -> Column:
    """Text whose letters have lost their accents and other marks."""
    return F.regexp_replace(F.translate(col(c), *_accents()), r"\p{M}", "")


def without_accents(c) -> Column:
    """Text with every Latin letter reduced to its plain form, stroked ones included."""
    return F.translate(without_marks(c), STROKED, UNSTROKED)


@functools.cache
def _accents() -> tuple[str, str]:
    """Accented Latin letters and, in the same order, the letters beneath the accents."""
    plain = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]}
    pairs = [(c, p) for c, p in plain.items() if c != p and p.isascii()]
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def event_label(c) -> Column:
    """Standardised clickstream label: outer white space removed, lower-cased."""
    return F.lower(strip(c))


def funnel_stage(c) -> Column:
    """Funnel depth of a standardised label: view 1, addtocart 2, transaction 3, else 0."""
    c = col(c)
    return (
        F.when(c == "view", 1).when(c == "addtocart", 2).when(c == "transaction", 3).otherwise(0)
    ).cast("int")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds, as a bigint (0 for none)."""
    return F.count_if(cond).cast("bigint")


def label_rules(rules, default) -> Column:
    """First matching rule wins: ``rules`` is a list of (condition, label)."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def mean(c) -> Column:
    """Unrounded mean as a double: an exact sum divided by the count, so no
    decimal scale limits the digits kept."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)).cast("double"))


def window_mean(c, window) -> Column:
    """Unrounded mean over a window: exact decimal sum over the count, as a double."""
    return F.try_divide(F.sum(col(c)).over(window).cast("double"), F.count(col(c)).over(window).cast("double"))


def exact(c) -> Column:
    """An integral or money column as a double for a ratio.

    Ratios are taken in double over exact sums and rounded by :func:`r`.
    Decimal division is avoided on purpose: when its precision overflows,
    Spark cuts the quotient to 6 decimals first, which can turn 3.4149996
    into 3.415 and then round it the wrong way.
    """
    return col(c).cast("double")


def exact_ratio(num, den) -> Column:
    """``num / den`` in double, NULL on a zero denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def exact_pct(num, den) -> Column:
    """``num x 100 / den`` in double (multiplied first), NULL on a zero denominator."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))
