"""Declared schemas of the landed tables. Nothing is inferred: inference would
turn the code ``000001`` into the number 1."""

from pyspark.sql import types as T

S, D, DT, TS = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()
I, L = T.IntegerType(), T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Bar columns of a cleaned daily series, in their output order.
BAR_COLUMNS = ("symbol", "date", "open", "close", "low", "high", "volume", "amount", "turnover")
# Columns that must hold a value for a daily bar to count as complete.
VALUE_COLUMNS = ("open", "close", "low", "high", "volume", "amount", "turnover")
NUMBER_COLUMNS = ("open", "close", "low", "high", "volume", "amount")

DAILY_BARS = _struct(
    ("symbol", S), ("date", DT), ("open", D), ("close", D), ("low", D), ("high", D),
    ("volume", D), ("amount", D), ("turnover", S), ("fetch_id", L), ("fetched_at", TS), ("src_pos", I),
)
WEEKLY_BARS = _struct(
    ("symbol", S), ("date", DT), ("open", D), ("close", D), ("high", D), ("low", D),
    ("volume", D), ("fetch_id", L), ("fetched_at", TS), ("src_pos", I),
)
DAILY_PAYLOADS = _struct(("payload_id", L), ("symbol", S), ("fetched_at", TS), ("payload", S))
WEEKLY_PAYLOADS = _struct(("payload_id", L), ("feed_key", S), ("fetched_at", TS), ("payload", S))
QUOTE_REQUESTS = _struct(("request_id", L), ("symbol_text", S), ("look_back_text", S), ("submitted_at", TS))
FOREST_NODES = _struct(
    ("model_id", L), ("symbol", S), ("look_back", I), ("trained_at", TS), ("tree", I), ("node", I),
    ("feature", I), ("threshold", D), ("left_node", I), ("right_node", I), ("value", D),
)

TABLES = {
    "daily_bars": DAILY_BARS,
    "weekly_bars": WEEKLY_BARS,
    "daily_payloads": DAILY_PAYLOADS,
    "weekly_payloads": WEEKLY_PAYLOADS,
    "quote_requests": QUOTE_REQUESTS,
    "forest_nodes": FOREST_NODES,
}

# Layout of fitted forests, shared by stored and freshly fitted models.
NODE_COLUMNS = ("model_id", "symbol", "look_back", "tree", "node", "feature", "threshold",
                "left_node", "right_node", "value")
NODES = _struct(
    ("model_id", L), ("symbol", S), ("look_back", I), ("tree", I), ("node", I), ("feature", I),
    ("threshold", D), ("left_node", I), ("right_node", I), ("value", D),
)

CHANGES = T.StructType([T.StructField(n, D, True) for n in ("tomorrow", "week", "month", "year")])
