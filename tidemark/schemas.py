"""Schemas and column lists of the landing table, manifest, audit log and published tables."""

from pyspark.sql import types as T

# Payload columns of a change row, in landing order.
CHANGE_COLUMNS = ["op", "order_id", "customer_id", "status", "amount", "changed_at", "tx_seq"]

# Columns whose values make up an event's payload (everything but the sequence number).
PAYLOAD_COLUMNS = ["op", "order_id", "customer_id", "status", "amount", "changed_at"]

LANDING_COLUMNS = ["source_file", "row_num"] + CHANGE_COLUMNS

STAGE_COLUMNS = ["record_key"] + LANDING_COLUMNS

AMOUNT_TYPE = T.DecimalType(10, 2)
KEY_TYPE = T.DecimalType(20, 0)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("tx_seq", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("load_order", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("invocation_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INCOMING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CURRENT_COLUMNS = [
    "order_id", "customer_id", "status", "amount", "changed_at",
    "latest_tx_seq", "is_deleted", "deleted_at",
]

DIM_ORDER_COLUMNS = ["order_key", "customer_key"] + CURRENT_COLUMNS + ["run_timestamp"]

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "run_timestamp"]

FACT_COLUMNS = [
    "tx_seq", "order_id", "customer_id", "op", "status", "amount", "changed_at",
    "source_file", "run_timestamp",
]

OPEN_ORDER_COLUMNS = ["order_id", "customer_id", "status", "amount", "changed_at"]

AS_OF_COLUMNS = ["batch", "order_id", "status", "amount", "is_deleted"]

# The five published tables, in build order; each gets one audit row per build.
PUBLISHED_TABLES = ["dim_order", "dim_customer", "fact_order_change", "dm_open_orders", "dm_order_as_of"]

# Closed lists of the accepted-value checks.
ACCEPTED_OPS = ["I", "U", "D"]
ACCEPTED_STATUSES = ["pending", "paid", "shipped", "cancelled"]
DELETE_OP = "D"
