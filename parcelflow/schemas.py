"""Declared schemas of landed and curated datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("item_id", LongType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("status", StringType()),
    ("order_ts", StringType()),
)

RAW_INVENTORY = _schema(
    ("item_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("warehouse", StringType()),
    ("stock_level", IntegerType()),
    ("last_update", StringType()),
)

INVENTORY_DOCUMENT = _schema(
    ("_id", StringType()),
    ("item_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("warehouse", StringType()),
    ("stock_level", IntegerType()),
    ("last_update", StringType()),
    ("tags", ArrayType(StringType())),
)

RAW_STATUS = _schema(
    ("order_id", LongType()),
    ("courier_id", StringType()),
    ("status", StringType()),
    ("ts", StringType()),
)

RAW_GPS = _schema(
    ("courier_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("ts", StringType()),
)

MESSAGE = _schema(
    ("message_id", StringType()),
    ("publish_time", TimestampType()),
    ("payload", BinaryType()),
)

CURATED_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("item_id", LongType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("status", StringType()),
    ("order_ts", TimestampType()),
    ("source_file", StringType()),
    ("total_order_value", DecimalType(21, 2)),
)

CURATED_INVENTORY = _schema(
    ("item_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("warehouse", StringType()),
    ("stock_level", IntegerType()),
    ("last_update", StringType()),
    ("stock_alert_flag", BooleanType()),
)

CURATED_STATUS = _schema(
    ("order_id", LongType()),
    ("courier_id", StringType()),
    ("status", StringType()),
    ("ts", TimestampType()),
)

CURATED_GPS = _schema(
    ("courier_id", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("event_time", TimestampType()),
    ("order_id", LongType()),
    ("status", StringType()),
    ("ts", TimestampType()),
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
