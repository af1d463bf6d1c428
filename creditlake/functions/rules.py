"""Scorecard rules as column expressions.

Eleven rules turn borrower attributes into points on a fixed scale, three
weights turn the points into components, and cut-offs turn the score into
a letter grade. The scale, weights, cut-offs and labels live in a frozen
``Scorecard`` so callers can change them without touching the rules.

In every rule the first true branch wins, a comparison with NULL is never
true, and a value no branch covers gives NULL (so one unknown input makes
the score and grade NULL rather than silently counting as zero).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of, match_text


@dataclass(frozen=True)
class PointScale:
    """Points awarded per verdict."""
    unacceptable: int = 0
    very_bad: int = 100
    bad: int = 250
    good: int = 500
    very_good: int = 650
    excellent: int = 800


@dataclass(frozen=True)
class Scorecard:
    points: PointScale = PointScale()
    # Component weights, exact decimals.
    payment_weight: Decimal = Decimal("0.20")
    default_weight: Decimal = Decimal("0.45")
    financial_weight: Decimal = Decimal("0.35")
    # Final grade: a score strictly above a cut-off earns its label, checked
    # from the highest; anything else gets the last label.
    cutoffs: tuple[tuple[float, str], ...] = (
        (2500, "A"), (2000, "B"), (1500, "C"), (1000, "D"), (750, "E"))
    lowest_label: str = "F"
    # Sub-grade factors for sub-grades 1 to 5.
    sub_grade_factors: tuple[Decimal, ...] = (
        Decimal("1"), Decimal("0.8"), Decimal("0.6"), Decimal("0.4"), Decimal("0.2"))
    # Cells with a factor of their own.
    cell_factors: tuple[tuple[str, Decimal], ...] = (("E5", Decimal("0.6")),)
    # Points for over five public records or an unknown number; None for the scale's very-bad points.
    many_public_records: int | None = None
    # Points for loan statuses that no rule knows: (text that the status contains, points), the first match wins.
    more_statuses: tuple[tuple[str, int], ...] = ()

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(lbl for _, lbl in self.cutoffs) + (self.lowest_label,)

    def grade_base(self) -> dict[str, int]:
        """Base points per loan grade; F and G earn nothing."""
        p = self.points
        return {"A": p.excellent, "B": p.very_good, "C": p.good, "D": p.bad,
                "E": p.very_bad, "F": p.unacceptable, "G": p.unacceptable}

    def grade_points(self) -> dict[str, Decimal]:
        """Points per sub-grade cell, derived from base points and factors."""
        own = dict(self.cell_factors)
        return {f"{grade}{n}": base * own.get(f"{grade}{n}", factor)
                for grade, base in self.grade_base().items()
                for n, factor in enumerate(self.sub_grade_factors, start=1)}


DEFAULT_CARD = Scorecard()

# A change under discussion: E5 follows the other sub-grades, many or unknown public records earn
# nothing, and the long form of the late status is known.
PROPOSED_CARD = Scorecard(cell_factors=(), many_public_records=0, more_statuses=(("late (31-120 days)", 100),))

POINT_COLUMNS = ("last_payment_pts", "total_payment_pts", "delinq_pts",
                 "public_records_pts", "public_bankruptcies_pts", "enq_pts",
                 "hardship_pts", "loan_status_pts", "home_pts", "credit_limit_pts",
                 "grade_pts")
PAYMENT_POINTS = POINT_COLUMNS[:2]
DEFAULT_POINTS = POINT_COLUMNS[2:7]
FINANCIAL_POINTS = POINT_COLUMNS[7:]

SCORE_TYPE = "decimal(17,4)"


def _int(v: int) -> Column:
    return F.lit(v).cast("int")


def last_payment_pts(last_payment_amount, installment, card: Scorecard = DEFAULT_CARD) -> Column:
    """Last payment against the instalment, compared as doubles."""
    p = card.points
    a = col_of(last_payment_amount).cast("double")
    i = col_of(installment).cast("double")
    return (F.when(a < i * 0.5, _int(p.very_bad))
            .when(a < i, _int(p.bad))
            .when(a == i, _int(p.good))
            .when(a <= i * 1.5, _int(p.very_good))
            .when(a > i * 1.5, _int(p.excellent))
            .otherwise(_int(p.unacceptable)))


def total_payment_pts(total_payment_recorded, funded_amount_investor,
                      card: Scorecard = DEFAULT_CARD) -> Column:
    """Total paid against the amount investors funded."""
    p = card.points
    t = col_of(total_payment_recorded).cast("double")
    f = col_of(funded_amount_investor).cast("double")
    return (F.when(t >= f * 0.5, _int(p.very_good))
            .when((t > 0) & (t < f * 0.5), _int(p.good))
            .when((t == 0) | t.isNull(), _int(p.unacceptable)))


def count_pts(count, card: Scorecard = DEFAULT_CARD, worst: int | None = None) -> Column:
    """Points for an event count: 0 best, 1-2, 3-5, then over 5 or unknown.

    ``worst`` is the points for over 5 or NULL (the scale's zero unless given).
    """
    p = card.points
    c = col_of(count)
    worst_pts = p.unacceptable if worst is None else worst
    return (F.when(c == 0, _int(p.excellent))
            .when(c.between(1, 2), _int(p.bad))
            .when(c.between(3, 5), _int(p.very_bad))
            .when((c > 5) | c.isNull(), _int(worst_pts)))


def delinq_pts(c, card: Scorecard = DEFAULT_CARD) -> Column:
    return count_pts(c, card)


def public_records_pts(c, card: Scorecard = DEFAULT_CARD) -> Column:
    """Public records: the worst band earns the scale's very-bad points, not zero, unless the card says otherwise."""
    own = card.many_public_records
    return count_pts(c, card, worst=card.points.very_bad if own is None else own)


def public_bankruptcies_pts(c, card: Scorecard = DEFAULT_CARD) -> Column:
    return count_pts(c, card)


def enq_pts(c, card: Scorecard = DEFAULT_CARD) -> Column:
    return count_pts(c, card)


def hardship_pts(flag, card: Scorecard = DEFAULT_CARD) -> Column:
    """'N' is good; 'Y' or unknown is bad; other text (such as 'n') is NULL."""
    p = card.points
    f = col_of(flag)
    return (F.when(f == "N", _int(p.very_good))
            .when((f == "Y") | f.isNull(), _int(p.bad)))


def loan_status_pts(status, card: Scorecard = DEFAULT_CARD) -> Column:
    p = card.points
    # Status texts searched for, case-insensitively, in this order.
    cases = [(["fully paid"], p.excellent), (["current"], p.good),
             (["in grace period"], p.bad),
             (["late (16-30 days)", "late (31-120)"], p.very_bad),
             (["charged off"], p.unacceptable)]
    cases += [([text.lower()], points) for text, points in card.more_statuses]
    return match_text(status, cases).cast("int")


def home_pts(home_ownership, card: Scorecard = DEFAULT_CARD) -> Column:
    p = card.points
    c = col_of(home_ownership)
    # Home-ownership texts searched for, case-insensitively, in this order.
    cases = [(["own"], p.excellent), (["rent"], p.good), (["mortgage"], p.bad),
             (["any"], p.very_bad)]
    return (F.when(c.isNull(), _int(p.very_bad))
            .otherwise(match_text(c, cases).cast("int")))


def credit_limit_pts(funded_amount, total_high_credit_limit,
                     card: Scorecard = DEFAULT_CARD) -> Column:
    """Funded amount as a share of the credit limit (the limit is multiplied, never divided)."""
    p = card.points
    f = col_of(funded_amount).cast("double")
    lim = col_of(total_high_credit_limit).cast("double")
    return (F.when(f <= lim * 0.1, _int(p.excellent))
            .when(f <= lim * 0.2, _int(p.very_good))
            .when(f <= lim * 0.3, _int(p.good))
            .when(f <= lim * 0.5, _int(p.bad))
            .when(f <= lim * 0.7, _int(p.very_bad))
            .when(f > lim * 0.7, _int(p.unacceptable)))


def grade_pts(grade, sub_grade, card: Scorecard = DEFAULT_CARD) -> Column:
    """Points of a (grade, sub-grade) cell, looked up in a literal map.

    The sub-grade's letter must equal the grade, except that F and G
    sub-grades may be mixed; anything else is NULL. The points are whole
    numbers unless the card gives fractions.
    """
    g = col_of(grade)
    s = col_of(sub_grade)
    cells = card.grade_points()
    kind = "int" if all(v == int(v) for v in cells.values()) else "decimal(12,4)"
    cell_map = F.create_map(*[x for k, v in cells.items() for x in (F.lit(k), F.lit(v).cast(kind))])
    letter = F.substring(s, 1, 1)
    lowest = ("F", "G")
    same_letter = (letter == g) | (g.isin(*lowest) & letter.isin(*lowest))
    valid = g.isin(*card.grade_base()) & same_letter
    return F.when(valid, F.try_element_at(cell_map, s))


def weighted(weight: Decimal, *points: str | Column) -> Column:
    """weight x sum(points) in exact decimal arithmetic; NULL if any point is NULL."""
    total = None
    for pt in points:
        c = col_of(pt).cast("decimal(12,4)")
        total = c if total is None else total + c
    return (F.lit(weight) * total).cast(SCORE_TYPE)


def payment_history_pts(card: Scorecard = DEFAULT_CARD) -> Column:
    return weighted(card.payment_weight, *PAYMENT_POINTS)


def defaulters_history_pts(card: Scorecard = DEFAULT_CARD) -> Column:
    return weighted(card.default_weight, *DEFAULT_POINTS)


def financial_health_pts(card: Scorecard = DEFAULT_CARD) -> Column:
    return weighted(card.financial_weight, *FINANCIAL_POINTS)


def total_score(*components: str | Column) -> Column:
    total = None
    for comp in components:
        c = col_of(comp)
        total = c if total is None else total + c
    return total.cast(SCORE_TYPE)


def final_grade(score, card: Scorecard = DEFAULT_CARD) -> Column:
    """Letter grade of a score; NULL stays NULL."""
    s = col_of(score)
    out = None
    for cutoff, label in card.cutoffs:
        cond = s > F.lit(Decimal(str(cutoff)))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.when(s.isNotNull(), card.lowest_label)
