"""Text that only looks like a number, an attribute or JSON is refused.  All inputs are made up."""

from pyspark.sql import functions as F

from flowtally.functions import messages, money, tokens
from flowtally.operators.catalogue import validated_aggregate
from flowtally.operators.messages import decode_events, decode_logs
from flowtally.operators.transactions import decode_messages


def test_payload_must_be_one_json_object(spark):
    good = '{"user_id": 1, "item_id": 2, "event_type": "click", "timestamp": "t"}'
    bad = ["{'user_id': 1}", '{"user_id": NaN}', good + " " + good, good + " x}"]
    df = spark.createDataFrame([(p,) for p in [good, *bad]], "payload string")
    parsed = messages.parse_json("payload", messages.LOG_PAYLOAD)
    assert [r[0] for r in df.select(messages.json_ok(parsed, "payload")).collect()] == [True] + [False] * 4


def test_payloads_that_close_a_list_around_them_are_refused(spark):
    good, more = '{"message":"a","event_type":"a","User":"a"}', '{"message":"b"}'
    bad = [f"{good}],[{more}", f"{good},{more}", f"{good}],{more}", f"{good}]}}", "{}],[{}"]
    df = spark.createDataFrame([(p, []) for p in [good, *bad]], f"payload string, headers {messages.HEADERS.simpleString()}")
    logs = decode_logs(df).select("message", "corrupt").collect()
    assert [r.message for r in logs] == ["a"] + [None] * 5 and [r.corrupt for r in logs] == [None, *bad]
    assert [r.event_type for r in decode_events(df).collect()] == ["a"] + [None] * 5
    txns = decode_messages(df.select(F.encode("payload", "UTF-8").alias("value"))).collect()
    assert [r.user for r in txns] == ["a"] + [None] * 5 and [r.corrupt_record for r in txns] == [None, *bad]


def test_only_ascii_digits_of_the_first_line_are_replaced(spark):
    texts = ["Timeout after 30 ms, try 2\nat line 7", "Timeout after 4000 ms, try 3", "", "\nx", "٣ of 3", "a1b22"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(messages.message_pattern("t")).collect()] == [
        "Timeout after # ms, try #", "Timeout after # ms, try #", "", "", "٣ of #", "a#b#"]


def test_line_end_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("$7.00\n",), ("$7.00",)], "amount string")
    assert [r[0] is None for r in df.select(money.parse_usd("amount")).collect()] == [True, False]
    assert not spark.range(1).select(F.lit("3\r").rlike(tokens.NUMBER_PIECE)).first()[0]


def test_java_number_suffixes_are_no_numbers(spark):
    df = spark.createDataFrame([("1d",), ("5f",), ("2",)], "v string")
    assert validated_aggregate(df, "v").first()["invalid_rows"] == 2
