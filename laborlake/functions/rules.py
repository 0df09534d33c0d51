"""Business rules shared by every job that counts movements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hire_flag(sign: Column | str) -> Column:
    """1 when the movement sign is exactly 1 (a hire), else 0.

    Anything that is not a hire counts as a separation: -1, 0 and NULL alike.
    Balances are therefore never ``sum(sign)``.
    """
    s = F.col(sign) if isinstance(sign, str) else sign
    return F.when(s == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")
