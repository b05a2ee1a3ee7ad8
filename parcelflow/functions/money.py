"""Order value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


def order_value(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price, the price first rounded half-up to cents.

    The double is rounded from its shortest decimal text (1.005 -> 1.01). A
    price beyond ``decimal(10,2)`` or a NULL operand gives NULL. An int quantity
    yields ``decimal(21,2)``.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p.try_cast(PRICE_TYPE)
