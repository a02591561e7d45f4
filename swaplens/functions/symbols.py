"""Symbol comparison for the coin catalogue.

Symbols match case-insensitively by full Unicode upper-casing (``ß`` becomes
``SS``); white space is significant, so ``'abc '`` and ``'ABC'`` differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symbol_key(symbol: Column | str) -> Column:
    return F.upper(F.col(symbol) if isinstance(symbol, str) else symbol)
