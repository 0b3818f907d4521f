"""Reading the order-management tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Readers
select only the columns a job needs so that the scan's ``ReadSchema`` stays
narrow, and filters written on the returned frame are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "categories", "shippers", "suppliers", "products", "customers", "employees",
    "sales_orders", "order_details", "order_loads", "customer_staging", "product_changes",
)

# Declared primary keys of the order-management tables.
PRIMARY_KEYS = {
    "categories": ("categoryid",),
    "shippers": ("shipperid",),
    "suppliers": ("supplierid",),
    "products": ("productid",),
    "customers": ("custid",),
    "employees": ("empid",),
    "sales_orders": ("orderid",),
    "order_details": ("orderid", "productid"),
    "customer_staging": ("stage_id",),
}

# The ten customer attributes after the key, in table order.
CUSTOMER_COLUMNS = ("companyname", "contactname", "contacttitle", "address", "city",
                    "region", "postalcode", "country", "phone", "fax")

PRODUCT_COLUMNS = ("productname", "supplierid", "categoryid", "unitprice", "discontinued")

ORDER_COLUMNS = ("orderid", "custid", "empid", "orderdate", "requireddate", "shippeddate",
                 "shipperid", "freight", "shipname", "shipaddress", "shipcity", "shipregion",
                 "shippostalcode", "shipcountry")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from folder ``base``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, base).sales_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.base, name, *columns)
