"""Shared column expressions.

Each helper returns a built-in Spark ``Column`` so it runs inside whole-stage code
generation; none of them evaluates Python per row. Several exist because the obvious Spark
function computes something else:

* calendar gaps count month or year *boundaries* (31 Jan to 1 Feb is one month), which
  ``months_between`` and ``datediff`` do not;
* means and ratios keep the type of the amounts: whole numbers truncate toward zero, amounts with
  cents round to the cent, while ``/`` and ``avg`` give doubles or longer decimals;
* a customer's name reads a missing part as empty, where ``concat`` would return null;
* shares print like ``85.6%`` with at most two decimals and no trailing zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------- calendar

def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a ``date``."""
    return F.trunc(_col(d), "month")


def quarter_start(d: ColumnOrName) -> Column:
    """First day of the date's calendar quarter, as a ``date``."""
    return F.trunc(_col(d), "quarter")


def year_start(d: ColumnOrName) -> Column:
    """1 January of the date's year, as a ``date``."""
    return F.trunc(_col(d), "year")


def period_start(d: ColumnOrName, grain: str) -> Column:
    """First day of the ``day``, ``month``, ``quarter`` or ``year`` holding the date."""
    if grain == "day":
        return _col(d)
    if grain in ("month", "quarter", "year"):
        return F.trunc(_col(d), grain)
    raise ValueError(f"unknown grain {grain!r}")


def year_of(d: ColumnOrName) -> Column:
    """Calendar year as ``bigint``."""
    return F.year(_col(d)).cast("long")


def month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 12 * year gap + month gap."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("long")


def year_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed from ``start`` to ``end``; birthdays within the year are ignored."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` as ``bigint`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start)).cast("long")


# ---------------------------------------------------------------------------- arithmetic

def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncating toward zero; null when the denominator is 0 or null."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, _integral_divide(n, d).cast("long"))


def _integral_divide(n: Column, d: Column) -> Column:
    # ``div`` truncates toward zero for integral operands (-7 div 2 = -3), unlike floor(-7 / 2).
    return F.call_function("div", n, d)


MONEY = "decimal(28,2)"


def has_cents(df: DataFrame, amount: str = "sales_amount") -> bool:
    """Whether the amounts are decimals with cents; otherwise they are whole numbers."""
    return isinstance(df.schema[amount].dataType, T.DecimalType)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, cents: bool) -> Column:
    """An amount divided by a positive count, in the amount's own type; null when the count is 0 or null.

    Whole numbers truncate toward zero. Amounts with cents are rounded to the cent, half away from
    zero, in whole-number arithmetic, so that no intermediate rounding decides a cent.
    """
    if not cents:
        return int_div(numerator, denominator)
    hundredths = (_col(numerator) * 100).cast("decimal(38,0)")
    count = _col(denominator).cast("decimal(19,0)")
    rounded = F.signum(hundredths).cast("int") * _integral_divide(F.abs(hundredths) * 2 + count, count * 2)
    return F.when(count != 0, (rounded.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY))


def mean(x: ColumnOrName, cents: bool) -> Column:
    """Aggregate: mean of the non-null values as ``ratio`` gives it; null if there are none."""
    c = _col(x)
    return ratio(F.sum(c), F.count(c), cents)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; null when either is null or the denominator is 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places, printed like ``85.6%``.

    The rounding is done in exact integer arithmetic on hundredths of a percent, so no
    binary-float tie decides a digit. Trailing zeros and a trailing point are dropped;
    an undefined share (whole 0 or null, or part null) prints as ``%`` alone.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    scaled = p * F.lit(10000).cast("decimal(38,0)")
    q = F.call_function("div", scaled, w)
    r = scaled - q.cast("decimal(38,0)") * w
    away = F.when(F.abs(r) * 2 >= F.abs(w), F.signum(scaled) * F.signum(w)).otherwise(F.lit(0))
    hundredths = (q + away.cast("long"))
    magnitude = F.abs(hundredths)
    whole_part = F.call_function("div", magnitude, F.lit(100)).cast("string")
    frac = magnitude % 100
    frac_text = (F.when(frac == 0, F.lit(""))
                 .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("long").cast("string")))
                 .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0"))))
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole_part, frac_text, F.lit("%"))
    defined = w.isNotNull() & (w != 0) & p.isNotNull()
    return F.when(defined, text).otherwise(F.lit("%"))


# ---------------------------------------------------------------------------- text

def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; a missing part reads as empty (so at least one space)."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


# ---------------------------------------------------------------------------- labels

def sign_label(diff: ColumnOrName, up: str, down: str, flat: str) -> Column:
    """``up`` for a positive difference, ``down`` for a negative one, else ``flat`` (null included)."""
    d = _col(diff)
    return F.when(d > 0, F.lit(up)).when(d < 0, F.lit(down)).otherwise(F.lit(flat))


def cost_band(cost: ColumnOrName, bounds: Sequence[int] = (100, 500, 1000)) -> Column:
    """Unit-cost band, first match wins.

    With bounds (b0, b1, ..., bn): below b0 is ``below b0``; [b0, b1] is ``b0-b1``; each later
    band (b_i, b_{i+1}] is ``b_i-b_{i+1}``; anything else, null included, is ``above bn``.
    """
    c = _col(cost)
    bounds = list(bounds)
    expr = F.when(c < bounds[0], F.lit(f"below {bounds[0]}"))
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        in_band = c.between(lo, hi) if i == 0 else ((c > lo) & (c <= hi))
        expr = expr.when(in_band, F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(f"above {bounds[-1]}"))


def age_group(age: ColumnOrName) -> Column:
    """Age band of a customer; unknown ages fall in the last band."""
    a = _col(age)
    return (F.when(a < 20, F.lit("under 20"))
            .when(a.between(20, 29), F.lit("20-29"))
            .when(a.between(30, 39), F.lit("30-39"))
            .when(a.between(40, 49), F.lit("40-49"))
            .otherwise(F.lit("50 and above")))


# Segment labels: the summary counts use title case, the per-customer report lower case.
SEGMENT_LABELS = ("VIP", "Regular", "New")
REPORT_SEGMENT_LABELS = ("vip", "regular", "new")


def customer_segment(lifespan: ColumnOrName, total_sales: ColumnOrName, *, min_months: int = 12,
                     vip_spend: int = 5000, labels: Sequence[str] = SEGMENT_LABELS) -> Column:
    """Loyal big spenders, loyal others, and everyone else, unknown lifespan or spend included."""
    life, sales = _col(lifespan), _col(total_sales)
    vip, regular, new = labels
    loyal = life >= min_months
    return (F.when(loyal & (sales > vip_spend), F.lit(vip))
            .when(loyal & (sales <= vip_spend), F.lit(regular))
            .otherwise(F.lit(new)))


def product_tier(total_sales: ColumnOrName, *, high: int = 50000, mid: int = 10000) -> Column:
    """Revenue tier of a product; unknown sales fall in the lowest tier."""
    s = _col(total_sales)
    return (F.when(s > high, F.lit("High performers"))
            .when(s >= mid, F.lit("Mid range"))
            .otherwise(F.lit("low_performers")))
