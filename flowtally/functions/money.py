"""Money text and amounts.

Amounts are kept as ``decimal(18,2)`` so that sums do not depend on how rows are split
across partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

USD = "decimal(18,2)"
VND = "decimal(38,2)"
RATE = "decimal(12,4)"

# Default VND per USD used when no rate is known.
FALLBACK_RATE = Decimal("26000")

# A plain signed decimal number: optional sign, digits, optional fraction (or a bare fraction).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_usd(amount: Column | str) -> Column:
    """``$1,234.50`` -> 1234.50 and ``$-54.00`` / ``-$54.00`` -> -54.00.

    Every ``$`` and ``,`` is removed; the rest must be a plain decimal number, which is
    rounded half up to cents.  Anything else (``n/a``, ``NaN``, ``(7.00)``, empty) is null.
    """
    stripped = F.translate(F.col(amount) if isinstance(amount, str) else amount, "$,", "")
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast(USD)).cast(USD)


def classify_sign(amount_usd: Column | str) -> Column:
    """Credit for a positive amount, Debit for a negative one, Unknown for zero or null."""
    a = F.col(amount_usd) if isinstance(amount_usd, str) else amount_usd
    return (F.when(a > 0, F.lit("Credit"))
            .when(a < 0, F.lit("Debit"))
            .otherwise(F.lit("Unknown")))


def rate_literal(rate) -> Column:
    """A VND-per-USD rate as an exact decimal literal."""
    return F.lit(Decimal(str(rate))).cast(RATE)


def to_vnd(amount_usd: Column | str, rate=FALLBACK_RATE) -> Column:
    """USD amount times the rate, exact, as ``decimal(38,2)``."""
    a = F.col(amount_usd) if isinstance(amount_usd, str) else amount_usd
    r = rate if isinstance(rate, Column) else rate_literal(rate)
    return (a * r).cast(VND)
