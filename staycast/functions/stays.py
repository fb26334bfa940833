"""Booking-derived columns, the stay classifier and the label rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.dates import lenient_date
from staycast.schemas import ERRONEOUS, LONG, STAY_TYPES, TIE_ORDER

INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def children_flag(children: Column | str = "srch_children_cnt") -> Column:
    """True when the booking has at least one child; null or negative counts as none."""
    return F.coalesce(_col(children) > 0, F.lit(False))


def stay_length(check_in: Column | str = "srch_ci", check_out: Column | str = "srch_co") -> Column:
    """Nights from check-in to check-out; may be 0 or negative, null if either is no date."""
    return F.datediff(lenient_date(check_out), lenient_date(check_in))


def join_key(hotel_id: Column | str = "hotel_id", check_in: Column | str = "srch_ci") -> Column:
    """Weather join key ``<hotel_id>/<check-in text>``; the date text is kept exactly as stored."""
    return F.concat(_col(hotel_id).cast("string"), F.lit("/"), _col(check_in))


def stay_type(nights: Column | str = "durationOfStay", zero_nights: str = "erroneous") -> Column:
    """Label a stay by its length.

    ``zero_nights="erroneous"`` (default) treats a 0-night stay as erroneous;
    ``zero_nights="long"`` keeps the streaming path's coded rule, where a
    0-night stay falls through to Long Stay.
    """
    if zero_nights not in ("erroneous", "long"):
        raise ValueError("zero_nights must be 'erroneous' or 'long'")
    n = _col(nights)
    expr = None
    for t in STAY_TYPES:
        if t is ERRONEOUS:
            continue
        cond = n.between(t.min_nights, t.max_nights)
        if zero_nights == "long" and t is LONG:
            cond = cond | (n == 0)
        expr = F.when(cond, F.lit(t.label)) if expr is None else expr.when(cond, F.lit(t.label))
    return expr.otherwise(F.lit(ERRONEOUS.label))


def most_popular_label(prefix: str = "") -> Column:
    """The batch label rule over the five counter columns.

    The type with the greatest count wins; ties go by Short, Standard,
    Standard Extended, Long; Erroneous only with a strictly greater count.
    """
    counts = {t.label: F.col(prefix + t.counter) for t in STAY_TYPES}
    top = F.greatest(*[counts[t.label] for t in TIE_ORDER if t is not ERRONEOUS])
    expr = F.when(counts[ERRONEOUS.label] > top, F.lit(ERRONEOUS.label))
    for t in TIE_ORDER:
        if t is not ERRONEOUS:
            expr = expr.when(counts[t.label] == top, F.lit(t.label))
    return expr


def checked_int(c: Column | str, what: str = "count") -> Column:
    """Cast a long to int, failing the job instead of wrapping when it does not fit."""
    c = _col(c)
    return F.when(
        (c > INT_MAX) | (c < -INT_MAX - 1),
        F.raise_error(F.lit(f"{what} does not fit in 32 bits")),
    ).otherwise(c).cast("int")
