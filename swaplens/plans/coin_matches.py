"""Missing coins that the service probably offers already under another symbol or spelling.

Names match if few characters differ for their length. Comparing all names with each other
would grow with the square of the catalogue. If k changes turn one name into another, then of
k + 1 parts of the first name one is unchanged, and stands at most k characters away from its
place in the second. So only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions.symbols import symbol_key
from ..sources.listing import listing_coins, parse_envelopes
from .catalog import supported_symbols

LENGTH_PER_CHANGE = 8  # a name of 8 letters may differ by one, one of 16 by two


def _parts(length: int, changes: int) -> list[tuple[int, int]]:
    """Start and end of ``changes + 1`` parts of about equal length."""
    cuts = [length * i // (changes + 1) for i in range(changes + 2)]
    return list(zip(cuts, cuts[1:]))


@F.udf(ArrayType(StringType()))
def _own_parts(name: str) -> list[str]:
    """Parts of a name for every number of changes that some partner of it may allow."""
    n = len(name)
    allowed = range(n // LENGTH_PER_CHANGE, n // (LENGTH_PER_CHANGE - 1) + 1) if n else ()
    return [f"{k}:{n}:{i}:{name[a:b]}" for k in allowed for i, (a, b) in enumerate(_parts(n, k))]


@F.udf(ArrayType(StringType()))
def _possible_parts(name: str) -> list[str]:
    """The same for all names that this one may match, cut from wherever they may stand in it."""
    n, found = len(name), set()
    for k in range(n // LENGTH_PER_CHANGE, n // (LENGTH_PER_CHANGE - 1) + 1) if n else ():
        for other in range(max(1, n - k), n + k + 1):
            for i, (a, b) in enumerate(_parts(other, k)):
                found |= {f"{k}:{other}:{i}:{name[a + s:b + s]}" for s in range(-k, k + 1) if 0 <= a + s and b + s <= n}
    return sorted(found)


def _spelled(name: str) -> Column:
    """Upper-cased letters and digits of a name."""
    return F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]", "")


def _bare(symbol: str) -> Column:
    return F.regexp_replace(symbol, r"(?U)^\s+|\s+$", "")


def missing_coin_matches(snapshots: DataFrame, supported_assets: DataFrame) -> DataFrame:
    """Pairs of a missing coin of any usable listing and a supported asset that match.

    They match if their symbols are equal but for white space at the ends (``same_symbol``), or
    if ``name_distance``, the number of characters to change between their spelled names, is at
    most an eighth of the longer one. Coins and assets without a name or symbol are left out.
    """
    coins = listing_coins(parse_envelopes(snapshots)).select("name", symbol_key("symbol").alias("symbol"))
    coins = (coins.dropna().distinct().join(supported_symbols(supported_assets), "symbol", "left_anti")
             .select("name", "symbol", _spelled("name").alias("spelled")).checkpoint())
    assets = (supported_assets.select(F.col("name").alias("supported_name"), symbol_key("symbol").alias("supported_symbol"))
              .dropna().distinct().withColumn("supported_spelled", _spelled("supported_name")).checkpoint())
    by_symbol = coins.join(assets, _bare("symbol") == _bare("supported_symbol"))
    by_name = (coins.withColumn("part", F.explode(_own_parts("spelled")))
               .join(assets.withColumn("part", F.explode(_possible_parts("supported_spelled"))), "part").drop("part"))
    distance = F.levenshtein("spelled", "supported_spelled")
    longer = F.greatest(F.length("spelled"), F.length("supported_spelled"))
    named = (F.length("spelled") > 0) & (F.length("supported_spelled") > 0) & (LENGTH_PER_CHANGE * distance <= longer)
    pairs = by_symbol.unionByName(by_name.where(named)).distinct()
    return pairs.select("name", "symbol", "supported_name", "supported_symbol",
                        (_bare("symbol") == _bare("supported_symbol")).alias("same_symbol"), distance.alias("name_distance"))
