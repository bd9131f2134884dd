"""Schema definitions for the warehouse tables and their input datasets."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
# Store UTC timestamps as TIMESTAMP_NTZ so the session time zone cannot shift them.
TIMESTAMP = TimestampNTZType()
# Represents any ID, count, amount or rate used in a check without loss of precision.
METRIC_DECIMAL = DecimalType(24, 4)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from `base_schemas`, appending one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


STAGING = columns(
    event_time=TEXT,
    event_type=TEXT,
    product_id=BIGINT,
    category_id=BIGINT,
    category_code=TEXT,
    brand=TEXT,
    price=DOUBLE,
    user_id=BIGINT,
    user_session=TEXT,
)
EVENT_FIELDS = tuple(STAGING.names)
TEXT_STAGING = columns(**dict.fromkeys(EVENT_FIELDS, TEXT))

ODS = columns(STAGING, dt=TEXT)

DWD = columns(
    event_ts=TIMESTAMP,
    event_type=TEXT,
    product_id=BIGINT,
    category_id=BIGINT,
    category_l1=TEXT,
    category_l2=TEXT,
    category_l3=TEXT,
    brand=TEXT,
    price=DOUBLE,
    user_id=BIGINT,
    user_session=TEXT,
    dt=TEXT,
)

DWS = columns(
    user_id=BIGINT,
    view_cnt=INT,
    cart_cnt=INT,
    purchase_cnt=INT,
    purchase_amt=DOUBLE,
    dt=TEXT,
)

ADS = columns(
    view_users=BIGINT,
    cart_users=BIGINT,
    purchase_users=BIGINT,
    view_to_cart_rate=DOUBLE,
    cart_to_purchase_rate=DOUBLE,
    dt=TEXT,
)

LINES = columns(file_name=TEXT, line_no=BIGINT, line=TEXT)
RESENT_EVENTS = columns(columns(delivery_no=INT), STAGING)
LATE_EVENTS = columns(columns(received_at=TIMESTAMP), STAGING)
USER_PROFILES = columns(
    user_id=BIGINT,
    signup_ts=TIMESTAMP,
    region=TEXT,
    channel=TEXT,
    erase_requested_at=TIMESTAMP,
)
CHECK_TARGETS = columns(check_name=TEXT, dt=TEXT, expected=METRIC_DECIMAL)
