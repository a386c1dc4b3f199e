"""Parsers agree with plain Python versions of the same rules on random text."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally.functions import money, timefields, tokens

MONEY_TEXT = st.text(alphabet="$,-+.0123456789 (n/aN", max_size=12)
TOKEN_TEXT = st.text(alphabet="+-.0123456789xe ", max_size=12)
WORDS_TEXT = st.text(alphabet="ab_ 9,.\té-Z", max_size=30)


def py_usd(text):
    if text is None:
        return None
    s = text.replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e16") else None


def py_lenient_int(t):
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
    elif re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", t):
        sign = -1 if t.startswith("-") else 1
        whole = t.lstrip("+-").split(".")[0] or "0"
        v = sign * int(whole)
    else:
        return None
    return v if -2**31 <= v < 2**31 else None


def py_hour(t):
    if t is None:
        return None
    head = t.split(":", 1)[0]
    return py_lenient_int(head) if re.fullmatch(r"[+-]?[0-9]+", head) else None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(MONEY_TEXT, min_size=50, max_size=50))
def test_parse_usd_matches_python(spark, values):
    assert run(spark, values, money.parse_usd) == [py_usd(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(TOKEN_TEXT, min_size=50, max_size=50))
def test_lenient_int_and_hour_match_python(spark, values):
    assert run(spark, values, tokens.lenient_int) == [py_lenient_int(v) for v in values]
    assert run(spark, values, timefields.hour_of_time) == [py_hour(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(WORDS_TEXT, min_size=30, max_size=30))
def test_tokenisers_match_python(spark, values):
    assert run(spark, values, tokens.space_tokens) == [[t for t in v.split(" ") if t] for v in values]
    assert run(spark, values, tokens.ascii_words) == [[t for t in re.split(r"[^A-Za-z0-9_]+", v) if t] for v in values]
    assert run(spark, values, tokens.unicode_words) == [[t for t in re.split(r"[^\w]+", v) if t] for v in values]
