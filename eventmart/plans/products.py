"""The product dimension: each product's latest known attributes, upserted from events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from eventmart import schemas
from eventmart.plans.warehouse import Warehouse

ATTRIBUTES = ("brand", "category_id", "price")

# Each attribute is stored as a (timestamp, value) struct. Merges keep the maximum struct, so the
# result is unaffected by batch order or replayed batches.
PRODUCT_SCHEMA = schemas.columns(
    product_id=schemas.BIGINT,
    **{
        name: schemas.columns(seen=schemas.TIMESTAMP, value=schemas.DWD[name].dataType)
        for name in ATTRIBUTES
    },
    first_seen=schemas.TIMESTAMP,
    last_seen=schemas.TIMESTAMP,
)


def _timestamped_value(name: str, is_valid: Column) -> Column:
    timestamped = struct(col("last_seen").alias("seen"), col(name).alias("value"))
    return when(is_valid, timestamped).alias(name)


class ProductDimension:
    """A dimension table with one row per product and the latest valid values of `ATTRIBUTES`."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.add_table(
            "dwd", "dim_product", PRODUCT_SCHEMA, partition_by=None
        )

    def upsert(self, detail: DataFrame) -> None:
        """Update existing products and insert new ones from a batch of events."""
        # Most events repeat their product's attributes. Deduplicate with a hash aggregation
        # first, because comparing the structs requires a sort.
        updates = (
            detail.dropna(subset=["product_id", "event_ts"])
            .groupBy("product_id", *ATTRIBUTES)
            .agg(
                F.min("event_ts").alias("first_seen"),
                F.max("event_ts").alias("last_seen"),
            )
            .select(
                "product_id",
                _timestamped_value("brand", col("brand") != ""),
                _timestamped_value("category_id", col("category_id").isNotNull()),
                _timestamped_value("price", col("price") > 0),
                "first_seen",
                "last_seen",
            )
        )
        latest_values = (F.max(name).alias(name) for name in (*ATTRIBUTES, "last_seen"))
        self.table.recover()
        by_product = self.table.read().unionByName(updates).groupBy("product_id")
        self.table.rewrite(
            by_product.agg(*latest_values, F.min("first_seen").alias("first_seen"))
        )

    def read(self) -> DataFrame:
        """Return products with unwrapped attribute values and first and last seen timestamps."""
        values = {name: col(f"{name}.value") for name in ATTRIBUTES}
        return self.table.read().withColumns(values)
