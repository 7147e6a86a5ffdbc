"""Typed schemas of the warehouse tables and the landing table of deliveries.

Keys are 64-bit integers, money is ``decimal(12,2)`` and quantities are
``smallint`` (the source's unsigned byte, 0-255, does not fit Spark's signed
byte). No column is declared NOT NULL: NULLs, orphans and repeated keys are
legal input and every job handles them.
"""

from pyspark.sql.types import (DateType, DecimalType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampType)

MONEY = DecimalType(12, 2)

SALES = StructType([
    StructField("order_number", StringType()),
    StructField("product_key", LongType()),
    StructField("customer_key", LongType()),
    StructField("order_date", DateType()),
    StructField("shipping_date", DateType()),
    StructField("due_date", DateType()),
    StructField("sales_amount", MONEY),
    StructField("quantity", ShortType()),
    StructField("price", MONEY),
])

CUSTOMERS = StructType([
    StructField("customer_key", LongType()),
    StructField("customer_id", LongType()),
    StructField("customer_number", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("country", StringType()),
    StructField("marital_status", StringType()),
    StructField("gender", StringType()),
    StructField("birthdate", DateType()),
    StructField("create_date", DateType()),
])

PRODUCTS = StructType([
    StructField("product_key", LongType()),
    StructField("product_id", LongType()),
    StructField("product_number", StringType()),
    StructField("product_name", StringType()),
    StructField("category_id", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("maintenance", StringType()),
    StructField("cost", MONEY),
    StructField("product_line", StringType()),
    StructField("start_date", DateType()),
])

CSV_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

# Table names as stored, and the schema of each.
TABLES = {
    "fact_sales": SALES,
    "dim_customer_info": CUSTOMERS,
    "dim_product_info": PRODUCTS,
    "csv_lines": CSV_LINES,
}

# Longest text each column accepts, from the warehouse's column definitions.
TEXT_LIMITS = {
    "fact_sales": {"order_number": 50},
    "dim_customer_info": {"customer_number": 50, "first_name": 50, "last_name": 50,
                          "country": 50, "marital_status": 50, "gender": 50},
    "dim_product_info": {"product_number": 30, "product_name": 50, "category_id": 30,
                         "category": 30, "subcategory": 30, "maintenance": 30,
                         "product_line": 30},
}
