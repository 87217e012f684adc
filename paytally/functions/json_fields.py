"""Fields of the JSON payload ``extra``.

The payload is parsed once per row into a struct holding only the fields the
jobs use, and that parse also tells whether the text is well-formed. Malformed
text, a missing key or a JSON null give NULL; string values come back unquoted
and untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("binInfo", T.StructType([
        T.StructField("bankName", T.StringType()),
        T.StructField("paymentSystem", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("cardDetails", T.StructType([
        T.StructField("pan", T.StringType()),
    ])),
])


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


#: A member written behind the payload. It is read back only if the parser got through the whole text.
_END = "_end_of_payload"
_WRAPPED = T.StructType([T.StructField("v", T.ArrayType(PAYLOAD)), T.StructField(_END, T.IntegerType())])
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(extra) -> Column:
    return F.concat(F.lit('{"v":['), _c(extra), F.lit(f'],"{_END}":1}}'))


def _parsed(extra) -> Column:
    return F.from_json(_wrapped(extra), _WRAPPED, _STRICT)


def parse_payload(extra) -> Column:
    """The payload's known fields; NULL where the text isn't well-formed JSON."""
    return F.when(json_ok(extra), F.get(_parsed(extra)["v"], F.lit(0)))


def bin_info(payload: Column) -> list[Column]:
    """bank_name, payment_system, bank_country from a parsed payload."""
    return [payload["binInfo"]["bankName"].alias("bank_name"),
            payload["binInfo"]["paymentSystem"].alias("payment_system"),
            payload["binInfo"]["country"].alias("bank_country")]


def card_pan(payload: Column) -> Column:
    return payload["cardDetails"]["pan"]


#: A JSON string: no raw control characters, quotes only behind a backslash.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'


def json_ok(extra) -> Column:
    """True for text that is exactly one well-formed JSON value, false otherwise.

    The text is parsed as the one element of an array that is followed by another member. Text that
    closes the array itself is told by the names it adds, which only text with a bracket can.
    Values other than objects don't fit the fields and are judged by their length as an array; as Spark then
    takes single quotes and raw line breaks in strings, no quote may be left once its
    proper strings are taken out. Repeated keys are well-formed."""
    e, parsed = _c(extra), _parsed(extra)
    no_more = F.json_object_keys(_wrapped(extra)) == F.array(F.lit("v"), F.lit(_END))
    one = F.json_array_length(F.concat(F.lit("["), e, F.lit("]"))) == 1
    other = no_more & one & ~F.regexp_replace(e, _STRING, "").rlike("[\"']")
    ok = F.when(parsed["v"].isNull(), other).otherwise((F.size(parsed["v"]) == 1) & (~e.contains("]") | no_more))
    return F.coalesce((parsed[_END] == 1) & ~e.contains(_END) & ok, F.lit(False))
