"""Declared schemas of the inputs. Streams never infer schemas, so every source is typed here."""

from pyspark.sql import types as T

# Columns of a record read from a message log (Spark's Kafka source layout).
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# JSON body of a tip message.
TIP = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("compliment_count", T.IntegerType()),
    ]
)

# JSON body of an order-item message: every field is text.
ORDER_ITEM = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
        )
    ]
)

# Order status events as received.
ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_receive_time", T.TimestampType()),
    ]
)

# Invoice CSV files: eight text columns with a header line.
INVOICE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
INVOICE = T.StructType([T.StructField(name, T.StringType()) for name in INVOICE_COLUMNS])

# Writes to the keyed animal table; ``written`` names the columns a write sets.
ANIMAL_MUTATION = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("written", T.ArrayType(T.StringType())),
    ]
)
