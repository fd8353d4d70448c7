"""The strict cell readers against a plain Python statement of the same rules, on random text."""

import random
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from fleetlens.sources.landing import is_whole, parse_number, parse_whole

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def expected_whole(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    mantissa, _, exponent = text.lower().partition("e")
    if exponent and abs(int(exponent)) > 1000:
        return 0 if not mantissa.strip("+-.0") else None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if value != value.to_integral_value() or abs(value) >= 2**63:
        return None
    return int(value)


def expected_is_whole(text):
    if not NUMBER.fullmatch(text):
        return False
    mantissa, _, exponent = text.lower().partition("e")
    if not mantissa.strip("+-.0"):
        return True
    if exponent and abs(int(exponent)) > 1000:
        return int(exponent) > 0
    _, digits, shift = Decimal(text).as_tuple()
    return shift >= 0 or not any(digits[shift:])


def random_cells(n, seed):
    rng = random.Random(seed)
    alphabet = "0123456789.eE+- aN"
    cells = ["8", "8.0", "-0", "+.5", "1.", ".", "e5", "1e", "1e+3", "12.50", "NaN", "48-56", " 7", "7 ", "", None,
             "9223372036854775807", "9223372036854775808", "1.5e1", "2.5", "1e99999999999", "0e99999999999",
             "1.0000000000000000000001", "123456789012345678901234567890e-12", "1e-99999999999", "5e-9", "500e-2", "99999999999999999999.0"]
    for _ in range(n):
        length = rng.randint(1, 6)
        cells.append("".join(rng.choice(alphabet) for _ in range(length)))
    return cells


def test_readers_follow_the_rules(spark):
    cells = random_cells(3000, 5)
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = df.select("cell", parse_number(F.col("cell")).alias("num"), parse_whole(F.col("cell")).alias("whole")).collect()
    for row in got:
        assert row.num == expected_number(row.cell), row.cell
        assert row.whole == expected_whole(row.cell), row.cell


def test_whole_numbers_of_any_size(spark):
    cells = [cell for cell in random_cells(3000, 6) if cell is not None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for row in df.select("cell", is_whole(F.col("cell")).alias("whole")).collect():
        assert row.whole == expected_is_whole(row.cell), row.cell
