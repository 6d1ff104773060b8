"""Column expressions for hex quantities, hashes and addresses.

Checks, 64-bit decoding and case folding compile to built-in Catalyst
expressions, so they run inside the JVM next to the scan. Exact 256-bit
decimal text is produced in an Arrow-batched function; sums of such values
are split into base-10^9 limbs that Spark adds as BIGINT.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shapes of JSON-RPC strings: a quantity is 0x plus 1 to 64 hex digits, a
# hash 0x plus 64, an address 0x plus 40; digits match in either case.
# ``\z`` anchors at the very end, so a trailing newline never passes.
QUANTITY_PATTERN = r"^0x[0-9a-fA-F]{1,64}\z"
HASH_PATTERN = r"^0x[0-9a-fA-F]{64}\z"
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"

ZERO_ADDRESS = "0x" + "0" * 40
ZERO_NONCE = "0x" + "0" * 16

_LIMB = 1_000_000_000  # base of the decimal limbs
_LIMBS = 9  # 81 digits, enough for 2^256


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_pattern(pattern: str) -> str:
    """A Java regex as a Spark SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


def quantity_sql(name: str) -> str:
    return f"coalesce({_ident(name)} rlike {_sql_pattern(QUANTITY_PATTERN)}, false)"


def hash_sql(name: str) -> str:
    return f"coalesce({_ident(name)} rlike {_sql_pattern(HASH_PATTERN)}, false)"


def address_sql(name: str) -> str:
    return f"coalesce({_ident(name)} rlike {_sql_pattern(ADDRESS_PATTERN)}, false)"


def hex_to_long_sql(name: str) -> str:
    """SQL text: BIGINT of a hex quantity column; null when absent, malformed or >= 2^63."""
    d = f"coalesce(nullif(regexp_replace(lower(substring({_ident(name)}, 3, 64)), '^0+', ''), ''), '0')"
    fits = f"(length({d}) < 16 OR (length({d}) = 16 AND substring({d}, 1, 1) < '8'))"
    return f"CASE WHEN {quantity_sql(name)} AND {fits} THEN CAST(conv({d}, 16, 10) AS BIGINT) END"


def is_quantity(c: Column | str) -> Column:
    """True for a well-formed hex quantity, false otherwise (never null)."""
    if isinstance(c, str):
        return F.expr(quantity_sql(c))
    return F.coalesce(c.rlike(QUANTITY_PATTERN), F.lit(False))


def is_hash(c: Column | str) -> Column:
    if isinstance(c, str):
        return F.expr(hash_sql(c))
    return F.coalesce(c.rlike(HASH_PATTERN), F.lit(False))


def is_address(c: Column | str) -> Column:
    if isinstance(c, str):
        return F.expr(address_sql(c))
    return F.coalesce(c.rlike(ADDRESS_PATTERN), F.lit(False))


def _significant_digits(c: Column) -> Column:
    """Lower-case hex digits without the 0x prefix and leading zeros; '0' for zero."""
    digits = F.regexp_replace(F.lower(F.substring(c, 3, 64)), "^0+", "")
    return F.when(digits == "", F.lit("0")).otherwise(digits)


def hex_to_long(c: Column | str) -> Column:
    """Decode a hex quantity to BIGINT; null when absent, malformed or >= 2^63."""
    if isinstance(c, str):
        return F.expr(hex_to_long_sql(c))
    d = _significant_digits(c)
    fits = (F.length(d) < 16) | ((F.length(d) == 16) & (F.substring(d, 1, 1) < "8"))
    return F.when(is_quantity(c) & fits, F.conv(d, 16, 10).cast("bigint"))


def _idiv(total: Column, divisor: int) -> Column:
    """Exact integer division of a non-negative BIGINT (no floating point)."""
    exact = (total - F.pmod(total, F.lit(divisor))).cast("decimal(20,0)")
    return (exact / F.lit(divisor).cast("decimal(10,0)")).cast("bigint")


_QUANTITY_RE = re.compile(r"0x[0-9a-fA-F]{1,64}")


def decimal_strings(values: list[str | None]) -> list[str | None]:
    """Exact base-10 text of hex quantities; None for absent or malformed ones."""
    return [str(int(v[2:], 16)) if v is not None and _QUANTITY_RE.fullmatch(v) else None for v in values]


@F.arrow_udf(T.StringType())
def _hex_to_decimal_batch(arr: pa.Array) -> pa.Array:
    return pa.array(decimal_strings(arr.to_pylist()), type=pa.string())


def hex_to_decimal(c: Column | str) -> Column:
    """Decode a hex quantity to an exact base-10 string of up to 256 bits.

    Null when absent or malformed. A quantity needs up to 78 digits, beyond
    ``DecimalType`` and ``conv``; a fold over base-10^9 limbs with
    higher-order functions is exact but runs interpreted at under a thousand
    rows per second and core, so the conversion runs in an Arrow-batched
    function (one column batch per call, integer parsing in C).
    """
    return _hex_to_decimal_batch(_col(c))


def limbs_to_decimal(limbs: Column) -> Column:
    """Little-endian base-10^9 limbs (each below 10^9) to a decimal string."""
    text = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    return F.regexp_replace(text, "^0+(?=.)", "")


def decimal_limbs(c: Column | str, limbs: int = _LIMBS) -> list[Column]:
    """Split a base-10 string of up to nine digits a limb into BIGINT limbs, least significant first."""
    c = _col(c)
    padded = F.lpad(c, limbs * 9, "0")
    return [F.substring(padded, (limbs - 1 - k) * 9 + 1, 9).cast("bigint") for k in range(limbs)]


def carry_limbs_to_decimal(limb_sums: list[Column]) -> Column:
    """Exact decimal string from per-limb sums that may exceed 10^9 each."""
    sums = F.array(*[s.cast("bigint") for s in limb_sums])
    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.lit("").alias("digits"))

    def step(st: Column, k: Column) -> Column:
        total = sums[k] + st["carry"]
        return F.struct(
            _idiv(total, _LIMB).alias("carry"),
            F.concat(F.lpad(F.pmod(total, F.lit(_LIMB)).cast("string"), 9, "0"), st["digits"]).alias("digits"),
        )

    text = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(limb_sums) - 1)), start, step,
        lambda st: F.concat(st["carry"].cast("string"), st["digits"]),
    )
    return F.regexp_replace(text, "^0+(?=.)", "")


def decimal_order_key(c: Column | str) -> Column:
    """A struct that orders base-10 strings without leading zeros by value."""
    c = _col(c)
    return F.struct(F.length(c).alias("n_digits"), c.alias("digits"))


def lower_hex(c: Column | str) -> Column:
    return F.lower(_col(c))


def canonical_address(c: Column | str) -> Column:
    """Lower-case 0x form of a 40-digit address; null when it is not one."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {address_sql(c)} THEN lower({_ident(c)}) END")
    return F.when(is_address(c), F.lower(c))
