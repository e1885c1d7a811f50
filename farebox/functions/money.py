"""Money arithmetic for revenue reports.

Amounts are stored as doubles. Revenue is summed in exact decimal cents so the
total does not depend on row order or partitioning: each amount is rounded half
up to cents, NULL, NaN and infinite amounts are skipped, negative amounts
(voided or disputed trips) count, and a group with nothing to sum has NULL
revenue. The total comes back as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row cents: room for amounts up to 10^28 dollars; the sum widens to 38 digits.
CENTS_TYPE = "decimal(30,2)"


def is_finite(c: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def cents(amount: Column) -> Column:
    """``amount`` rounded half up to cents, NULL for NULL, NaN or infinity."""
    return F.when(is_finite(amount), amount.try_cast(CENTS_TYPE))


def exact_and_huge(amount: Column) -> tuple[Column, Column]:
    """``amount`` in cents, and amounts too large for that: they are whole cents anyway and add up as doubles."""
    return cents(amount), F.when(is_finite(amount) & cents(amount).isNull(), amount)


def revenue_of(exact: Column, huge: Column) -> Column:
    """Aggregate: the revenue of amounts, or sums of amounts, split by ``exact_and_huge``."""
    exact, huge = F.sum(exact).cast("double"), F.sum(huge)
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)


def revenue(amount: Column | str = "total_amount") -> Column:
    """Aggregate: the sum of ``amount`` in cents, as a double."""
    return revenue_of(*exact_and_huge(F.col(amount) if isinstance(amount, str) else amount))


def finite_or_null(c: Column) -> Column:
    """``c`` when finite, else NULL, so that ``avg``/``sum`` skip NaN and infinity."""
    return F.when(is_finite(c), c)
