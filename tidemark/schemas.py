"""Table and message schemas.

Message schemas declare every field as a string: the JSON parser then hands
over string values unescaped and any other value as its JSON text, so each
field can be validated by explicit rules instead of failing the record.
"""

from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("ask_price", T.DoubleType()),
        T.StructField("ask_qty", T.DoubleType()),
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("bid_qty", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("prediction", T.BooleanType()),
    ]
)

TREND = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("avg_ask", T.DoubleType()),
        T.StructField("is_up", T.BooleanType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_part", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FEED_KEY = ["topic", "feed_part", "feed_offset"]

CORRUPT = "_corrupt_record"

# Quote message keys, in the order they are renamed below.  Keys differ only by
# case (b/B, a/A), so the parsed struct is cast by position to distinct names.
QUOTE_MESSAGE = T.StructType(
    [T.StructField(k, T.StringType()) for k in ["s", "b", "B", "a", "A", "timestamp"]]
    + [T.StructField(CORRUPT, T.StringType())]
)
QUOTE_MESSAGE_RENAMED = (
    "struct<symbol:string,bid_price:string,bid_qty:string,ask_price:string,"
    "ask_qty:string,timestamp:string,corrupt:string>"
)

# Post message: only the fields the jobs use; the rest are ignored.
POST_MESSAGE = T.StructType(
    [T.StructField(k, T.StringType()) for k in ["id", "text", "timestamp_ms", "receivedat"]]
    + [T.StructField(CORRUPT, T.StringType())]
)
