"""Row hashes and deterministic pseudo-random numbers derived from column values.

Unlike `rand(seed)`, hash-based random numbers are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    isnull,
    lit,
    log1p,
    octet_length,
    sha2,
    shiftrightunsigned,
    signum,
    substring,
    unhex,
    xxhash64,
)

FRACTION_BITS = 52
HEX_DIGITS_PER_STEP = 8


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def encode(*cols: Column | str) -> Column:
    """Serialise columns to a null-safe, length-prefixed string that is unique to their values.

    Supports strings and numbers. Pass timestamps as epoch values, since their string form depends
    on the session time zone.
    """
    parts = []
    for col in cols:
        text = as_column(col).cast("string")
        parts += [coalesce(octet_length(text), lit(-1)).cast("string"), text]
    return concat_ws(":", *parts)


def digest(*cols: Column | str) -> Column:
    """Return the 32-byte SHA-256 of `encode`, to avoid shuffling and comparing long strings."""
    return unhex(sha2(encode(*cols), 256))


def row_hash(*cols: Column | str) -> Column:
    """Return a 64-bit hash that, unlike `xxhash64`, distinguishes `(1, null)` from `(null, 1)`."""
    return xxhash64(*cols, *[isnull(col) for col in cols])


def fingerprint(prefix: str, *cols: Column | str) -> dict[str, Column]:
    """Return independent hashes `<prefix>_1` and `<prefix>_2` that identify a version of a key.

    With 128 bits, the collision probability is negligible even for a trillion versions, at a
    fraction of the cost of `digest`.
    """
    return {
        f"{prefix}_1": row_hash(lit(1), *cols),
        f"{prefix}_2": xxhash64(lit(2), *cols),
    }


def seeded_hash(namespace: str, seed: int, *cols: Column | str) -> Column:
    """Return a seeded 64-bit hash. Namespaces give independent results for the same seed."""
    return xxhash64(lit(f"{namespace}:{seed}"), *cols)


def uniform(namespace: str, seed: int, *cols: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1)."""
    bits = shiftrightunsigned(seeded_hash(namespace, seed, *cols), 64 - FRACTION_BITS)
    return bits / float(2**FRACTION_BITS)


def laplace_noise(scale: Column, secret: Column, *cols: Column | str) -> Column:
    """Generate zero-mean Laplace noise that cannot be predicted or removed without `secret`."""
    hex_digest = sha2(encode(secret, *cols), 256)
    bits = conv(substring(hex_digest, 1, FRACTION_BITS // 4), 16, 10).cast("bigint")
    centred = (bits + 0.5) / float(2**FRACTION_BITS) - 0.5
    return -scale * signum(centred) * log1p(-2 * F.abs(centred))


def md5_modulo(hex_digest: Column, modulus: int) -> Column:
    """Interpret an MD5 digest as an unsigned 128-bit integer and reduce it modulo `modulus`."""
    if not 0 < modulus <= 2**31:
        raise ValueError("modulus must be between 1 and 2**31")
    remainder = lit(0).cast("bigint")
    for start in range(1, 33, HEX_DIGITS_PER_STEP):
        digits = conv(substring(hex_digest, start, HEX_DIGITS_PER_STEP), 16, 10).cast(
            "bigint"
        )
        remainder = (remainder * 16**HEX_DIGITS_PER_STEP + digits) % modulus
    return remainder
