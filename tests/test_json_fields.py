"""Which payloads count as well-formed, and what is read from them. All texts are made up for the test."""

from paytally.functions import json_fields as J

PAYLOAD = '{"binInfo":{"bankName":"B"},"cardDetails":{"pan":"p"}}'
GOOD = {PAYLOAD: "B", "{}": None, "5": None, '"s"': None, "[1]": None, "null": None, " {} ": None, '{"a":1,"a":2}': None,
        '{"a":[1,{"b":2}],"binInfo":{"bankName":"x]"}}': "x]", '{"binInfo":5}': None, '{"binInfo":{"bankName":7}}': "7"}
BAD = ["", " ", None, PAYLOAD + "]", PAYLOAD + "], [", PAYLOAD + "] trailing words", PAYLOAD + " x", PAYLOAD[:-3], "{'a':1}", PAYLOAD + "," + PAYLOAD,
       "5,6", '{},"x":1', '{}],"y":[1', "{}]}", '{"a":"\n"}', "{a:1}", '{"a":01}', '{"a":NaN}', "}{", '"a" "b"', '{}],"_end_of_payload":1}']


def test_only_whole_json_values_count(spark):
    df = spark.createDataFrame([(t,) for t in [*GOOD, *BAD]], "extra string")
    rows = df.select("extra", J.json_ok("extra").alias("ok"), *J.bin_info(J.parse_payload("extra"))).collect()
    assert {r["extra"]: r["bank_name"] for r in rows if r["ok"]} == GOOD
    assert all(r["bank_name"] is None for r in rows if not r["ok"]) and len(rows) == len(GOOD) + len(BAD)
