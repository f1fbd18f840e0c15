"""Declared schemas of the input tables and of the records jobs produce."""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES = {
    "domain_list": struct(("line_no", L), ("domain", S)),
    "zone_answers": struct(("domain", S), ("answer", S)),
    "lookup_requests": struct(("request_id", L), ("ts", TS), ("domain", S)),
    "answer_log": struct(("id", L), ("domain", S), ("ip_address", S),
                         ("partition_number", I), ("timestamp", TS)),
    # Answers recorded with the cache off.
    "direct_answers": struct(("id", L), ("domain", S), ("ip_address", S), ("timestamp", TS)),
    "outcome_log": struct(("id", L), ("domain", S), ("partition_number", I),
                          ("result", S), ("timestamp", TS)),
    "sales_records": struct(("transaction_id", L), ("sale_date", T.DateType()),
                            ("product_category", S), ("product_name", S),
                            ("units_sold", I), ("unit_price", D), ("total_revenue", D),
                            ("sale_region", S), ("payment_method", S)),
    "order_file": struct(("id", L), ("product_name", S), ("unit_price", S),
                         ("payment_gateway", S), ("card_brand", S), ("bank", S),
                         ("region_name", S), ("address", S), ("email", S)),
    "stage_messages": struct(("topic", S), ("partition", I), ("offset", L),
                             ("timestamp", TS), ("value", S)),
    "map_snapshots": struct(("snapshot_id", L), ("captured_at", TS), ("url", S), ("html", S)),
    "incident_messages": struct(("topic", S), ("partition", I), ("offset", L),
                                ("timestamp", TS), ("value", S)),
}

# A topic message as delivered: the stage or topic name, its partition and
# offset, the broker time and the JSON payload.
ENVELOPE = TABLES["stage_messages"]

# Payload of an order message, in the order its JSON keys are written.
ORDER_MESSAGE = struct(("product_name", S), ("price", D), ("ID", L),
                       ("payment_method", S), ("card_brand", S), ("bank", S),
                       ("region", S), ("address", S), ("email", S))

ORDER_FIELDS = ["ID", "product_name", "price", "payment_method", "card_brand",
                "bank", "region", "address", "email"]

# Payload of a raw incident message.
RAW_INCIDENT = struct(("type", S), ("position", S), ("timestamp", S))

# The combined lookup log written by the resolver.
LOOKUP_LOG = struct(("request_id", L), ("ts", TS), ("domain", S), ("ip_address", S),
                    ("partition_number", I), ("result", S))
