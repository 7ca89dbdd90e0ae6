"""Deterministic pseudorandom values derived from a row's id.

Unlike ``rand()``, they are stable across partitioning, row order and task retries. Values generated
with different salts are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quoted, text_literal

DEFAULT_SEED = 42


def random_hash(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash. The hash permutes 64-bit ids, so distinct ids never collide."""
    return expr(_random_hash_sql(key_col, salt, seed))


def uniform_fraction(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform double in [0, 1)."""
    return expr(
        f"shiftrightunsigned({_random_hash_sql(key_col, salt, seed)}, 11) / {2**53}D"
    )


def uniform_index(key_col: str, salt: str, seed: int, size: int) -> Column:
    """Return a uniform integer from 0 to ``size - 1``."""
    return expr(f"pmod({_random_hash_sql(key_col, salt, seed)}, {size})")


def _random_hash_sql(key_col: str, salt: str, seed: int) -> str:
    return f"xxhash64({text_literal(f'{salt}:{seed}')}, bigint({quoted(key_col)}))"
