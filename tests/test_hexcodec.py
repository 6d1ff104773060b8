"""Hex quantities, hashes and addresses against Python integers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainweave.functions import hexcodec as H

EDGE = [
    "0x0", "0x00", "0x1", "0xff", "0xFF", "0XFF", "0x", "latest", None, "0x" + "f" * 64, "0x" + "f" * 65,
    "0x7fffffffffffffff", "0x8000000000000000", "0x0000000000000000000000001", "0x1\n", " 0x1",
    "0xc70d815d562d3cfa955",
]


def expected(v):
    import re

    if v is None or not re.fullmatch(r"0x[0-9a-fA-F]{1,64}", v):
        return None, None
    n = int(v[2:], 16)
    return str(n), (n if n < 2**63 else None)


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", H.hex_to_decimal("v").alias("d"), H.hex_to_long("v").alias("n")).collect()


def test_edge_values(spark):
    for row in decode(spark, EDGE):
        assert (row.d, row.n) == expected(row.v), row.v


def test_golden_header_values(spark):
    got = {r.v: r.d for r in decode(spark, ["0x102e448", "0x642a71d7", "0xc70d815d562d3cfa955", "0x77b1410bb9459000"])}
    assert got == {"0x102e448": "16966728", "0x642a71d7": "1680503255",
                   "0xc70d815d562d3cfa955": "58750003716598352816469", "0x77b1410bb9459000": "8624746280000000000"}


def test_max_quantity_has_78_digits(spark):
    [row] = decode(spark, ["0x" + "f" * 64])
    assert row.d == str(2**256 - 1) and len(row.d) == 78


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40), st.booleans())
def test_random_quantities(spark, numbers, upper):
    values = [hex(n).upper().replace("0X", "0x") if upper else hex(n) for n in numbers]
    for row in decode(spark, values):
        assert (row.d, row.n) == expected(row.v)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=60))
def test_limb_sums_are_exact(spark, numbers):
    df = spark.createDataFrame([(str(n),) for n in numbers], "v string")
    limbs = H.decimal_limbs("v")
    sums = df.agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(limbs)])
    total = sums.select(H.carry_limbs_to_decimal([F.col(f"s{i}") for i in range(len(limbs))]).alias("t")).first().t
    assert total == str(sum(numbers))


def test_address_shapes(spark):
    # Made-up address strings for the test.
    rows = [("0x" + "Ab" * 20,), ("0x" + "ab" * 20,), ("0x" + "ab" * 19,), (" 0x" + "ab" * 20,), ("0X" + "ab" * 20,)]
    df = spark.createDataFrame(rows, "raw string")
    got = df.select("raw", H.canonical_address("raw").alias("c"), H.is_address("raw").alias("ok")).collect()
    assert [(r.c, r.ok) for r in got] == [
        ("0x" + "ab" * 20, True), ("0x" + "ab" * 20, True), (None, False), (None, False), (None, False)]
