"""Column functions on small hand-made rows, including malformed ones.

Every amount, time, token, header and payload below is made up for the tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from flowtally.functions import messages, money, timefields, tokens
from flowtally.operators import transactions as tx


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_usd_forms(spark):
    got = one_col(spark, ["$1,234.50", "$-54.00", "-$54.00", "12.30", "$0.00", "n/a", "", "NaN", "(7.00)", None,
                          "$1.005"], money.parse_usd)
    assert got == [Decimal("1234.50"), Decimal("-54.00"), Decimal("-54.00"), Decimal("12.30"), Decimal("0.00"),
                   None, None, None, None, None, Decimal("1.01")]


def test_classify_sign(spark):
    got = one_col(spark, ["$1,234.50", "$-7.00", "$0.00", "(7.00)", "NaN"],
                  lambda c: money.classify_sign(money.parse_usd(c)))
    assert got == ["Credit", "Debit", "Unknown", "Unknown", "Unknown"]


def test_vnd_is_exact_and_widened(spark):
    got = one_col(spark, ["$50000.00", "$0.01"], lambda c: money.to_vnd(money.parse_usd(c), Decimal("25400.5")))
    assert got == [Decimal("1270025000.00"), Decimal("254.01")]


def test_swipe_time_fields_are_independent(spark):
    rows = [("2021", "2", "30", "01:00"), ("2021", "2", "3", "6:05"), ("2021", "12", "03", "06:05:09"),
            ("2023", "1", "1", "02:32"), (None, "1", "1", "02:32"), ("2023", "123", "1", "02:32")]
    df = spark.createDataFrame(rows, "year string, month string, day string, time string")
    out = df.select(timefields.swipe_timestamp().alias("ts"), timefields.hour_of_time("time").alias("h")).collect()
    assert [r.ts is None for r in out] == [True, True, True, False, True, True]
    assert [r.h for r in out] == [1, 6, 6, 2, 2, 2]
    assert out[3].ts.strftime("%Y-%m-%d %H:%M") == "2023-01-01 02:32"


def test_lenient_int(spark):
    vals = ["1", "+7", "-0", "3.7", "-4.2", ".5", "-.5", "5.", ".", "x", "abc", "1e3", "0x1F", "2147483647",
            "2147483648", "-2147483648", "-2147483649", "١٢", ""]
    got = one_col(spark, vals, tokens.lenient_int)
    assert got == [1, 7, 0, 3, -4, 0, 0, 5, None, None, None, None, None, 2147483647, None, -2147483648, None,
                   None, None]


def test_running_tokens_of_lines(spark):
    lines = spark.createDataFrame([(0, "1 2 x"), (1, "3.7 -4 2147483648"), (2, ""), (3, " \t 5 \t ")],
                                  "line_id bigint, line string")
    from flowtally.operators.numbers import integer_tokens
    got = [(r.line_id, r.position, r.value) for r in integer_tokens(lines).orderBy("line_id", "position").collect()]
    assert got == [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, -4), (3, 0, 5)]
    assert sum(v for _, _, v in got) == 7


def test_number_list_total(spark):
    got = one_col(spark, ["1,2 3", "1, 2", "", "x", "1.5,-2", "4"], tokens.number_list_total)
    assert got == [6.0, None, None, None, -0.5, 4.0]


def test_tokenisers(spark):
    text = ["été x_1.  Hello,hello"]
    assert one_col(spark, text, tokens.ascii_words)[0] == ["t", "x_1", "Hello", "hello"]
    assert one_col(spark, text, tokens.unicode_words)[0] == ["été", "x_1", "Hello", "hello"]
    assert one_col(spark, text, tokens.space_tokens)[0] == ["été", "x_1.", "Hello,hello"]
    assert one_col(spark, [None], tokens.unicode_words)[0] == []


def test_header_lookup_last_wins(spark):
    h = "array<struct<key:string,value:binary>>"
    rows = [([("log_level", b"INFO"), ("log_level", b"ERROR")],), ([],), ([("trace_id", b"1"), ("log_level", b"error")],)]
    df = spark.createDataFrame(rows, f"headers {h}")
    got = [r[0] for r in df.select(messages.header_value("headers", "log_level")).collect()]
    assert got == ["ERROR", None, "error"]


def test_json_decode_keeps_bad_rows(spark):
    # Payloads made up for the test: one valid, one truncated, one with a number and extra field.
    payloads = ['{"service_name": "a", "message": "x\\ny", "timestamp": "2024-12-01T00:00:00"}', '{bad', None,
                '{"service_name": 5, "message": "é", "extra": 1}', '{"service_name": "a"} trailing', '[1, 2]']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "log_offset bigint, payload string")
    df = df.withColumn("headers", F.array().cast(messages.HEADERS))
    from flowtally.operators.messages import decode_logs
    out = decode_logs(df).orderBy("log_offset").collect()
    assert out[0].message == "x\ny" and out[0].corrupt is None
    assert out[1].service_name is None and out[1].corrupt == "{bad"
    assert out[2].service_name is None and out[2].corrupt is None
    assert out[3].service_name == "5" and out[3].message == "é" and out[3].timestamp is None
    assert out[4].service_name is None and out[4].corrupt == '{"service_name": "a"} trailing'
    assert out[5].service_name is None and out[5].corrupt == "[1, 2]"


def test_device_status_codec(spark):
    payloads = ["a:Online", "a:Offline", "a:b:c", "nocolon", "", None, ":x"]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    dev, st, ok = messages.split_status("payload")
    out = df.select(dev.alias("d"), st.alias("s"), ok.alias("ok")).collect()
    assert [r.ok for r in out] == [True, True, False, False, False, False, True]
    assert [(r.d, r.s) for r in out if r.ok] == [("a", "Online"), ("a", "Offline"), ("", "x")]
    enc = df.where(ok).select(messages.join_status(dev, st).alias("p"), "payload").collect()
    assert all(r.p == r.payload for r in enc)


def test_clean_rule(spark):
    rows = [(None, "No"), ("", "No"), ("  ", None), ("Declined", "No"), (None, " Yes"), (None, "YES"), (None, "yes ")]
    df = spark.createDataFrame(rows, "errors string, is_fraud string")
    assert [r[0] for r in df.select(tx.is_clean()).collect()] == [True, True, True, False, False, False, False]


def test_product_overflow_is_widened(spark):
    from flowtally.operators.catalogue import with_stock_value
    df = spark.createDataFrame([(1, 50000, 50000), (2, None, 3)], "product_id bigint, price bigint, quantity int")
    assert [r.stock_value for r in with_stock_value(df).orderBy("product_id").collect()] == [2_500_000_000, None]


def test_validated_aggregate_refuses_bad_rows(spark):
    from flowtally.operators.catalogue import validated_aggregate
    df = spark.createDataFrame([("1",), ("2",), ("",)], "v string")
    r = validated_aggregate(df, "v").first()
    assert (r.rows, r.invalid_rows, r.total, r.mean) == (3, 1, None, None)
    good = validated_aggregate(df.where("v <> ''"), "v").first()
    assert (good.total, good.mean) == (3.0, 1.5)
    empty = validated_aggregate(df.where("false"), "v").first()
    assert (empty.rows, empty.invalid_rows, empty.total) == (0, 0, None)
    import pytest
    with pytest.raises(ValueError):
        validated_aggregate(df, "nope")


def test_token_counts_equal_split_sizes(spark):
    texts = ["été x_1.  Hello,hello", "", None, "  a  b ", "\tx\ny z", "a-b_c 9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for pattern, split_fn in [(tokens.NON_SPACE, tokens.space_tokens), (tokens.ASCII_WORD, tokens.ascii_words),
                              (tokens.UNICODE_WORD, tokens.unicode_words)]:
        got = df.select(tokens.count_tokens("t", pattern).alias("c"), F.size(split_fn("t")).alias("s")).collect()
        assert all(r.c == r.s for r in got), pattern
