"""Money arithmetic kept exact in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times unit price, no discount or tax, as an exact decimal.

    An INT quantity times a DECIMAL(10,2) price is DECIMAL(21,2); summed it
    becomes DECIMAL(31,2). NULL if either factor is NULL. ANSI mode makes an
    overflow fail instead of wrapping.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("int") * p.cast(PRICE_TYPE)
