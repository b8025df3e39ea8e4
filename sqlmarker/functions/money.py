"""Exact money arithmetic on decimal columns.

Prices are decimal(19,4) and discounts decimal(4,2).  Spark keeps a product of
decimals exact while its precision stays within 38 digits; past that it rounds
the scale.  The helpers below size the operands so every intermediate value is
exact.  Doubles appear only in the final output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_net(unit_price: Column, discount: Column, quantity: Column) -> Column:
    """unit_price * (1 - discount) * quantity, exact: decimal(19,4)*(5,2)*(10,0) fits 36 digits."""
    return unit_price * (F.lit(1) - discount) * quantity


def discount_product_sum(unit_price: Column, discount: Column, quantity: Column) -> Column:
    """Sum of unit_price * (unit_price * discount) * quantity (the second assignment's 'amount') as a double.

    The product of full decimal(19,4) prices would need 44 digits.  Each price is therefore
    split into millions and a rest, and the three parts of its square are summed exactly.
    For prices below a million only the last part is not zero, and the sum is rounded once.
    """
    rest = (unit_price % F.lit(1_000_000)).cast("decimal(10,4)")
    millions = ((unit_price - rest) / F.lit(1_000_000)).cast("decimal(9,0)")
    factor = (discount * quantity.cast("decimal(10,0)")).cast("decimal(14,2)")
    parts = ((millions * millions, 1e12), (millions * rest, 2e6), (rest * rest, 1.0))
    small, *large = [F.sum(part * factor).cast("double") * F.lit(scale) for part, scale in reversed(parts)]
    return small + large[0] + large[1]
