"""A small hand-checked star schema with the awkward cases the warehouse must handle.

Customer 2 has no last name, customer 4 no birthdate; product 12's category is
the four-letter text NULL and product 13 has no cost; sales hit unknown
customers (98, 99) and an unknown product (99), and one sale has no date.
All names and numbers are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from spokewise.schemas import CUSTOMERS, PRODUCTS, SALES

AS_OF = "2014-01-01"


def d(text):
    return dt.date.fromisoformat(text) if text else None


def money(text):
    return Decimal(text) if text is not None else None


def customers(spark):
    rows = [
        (1, 101, "C1", "Ada", "Stone", None, None, None, d("1994-12-31"), None),
        (2, 102, "C2", "Ben", None, None, None, None, d("1995-01-01"), None),
        (3, 1, "C3", "Cy", "Reed", None, None, None, d("1979-06-15"), None),
        (4, 104, "C4", "Di", "Moss", None, None, None, None, None),
        (5, 105, "C5", "Ed", "Park", None, None, None, d("1949-03-01"), None),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def products(spark):
    rows = [
        (10, None, "P10", "Alpha", None, "Bikes", None, None, money("500.00"), None, None),
        (11, None, "P11", "Alpha", None, "Bikes", None, None, money("1000.00"), None, None),
        (12, None, "P12", "Beta", None, "NULL", None, None, money("99.99"), None, None),
        (13, None, "P13", "Gamma", None, "Clothing", None, None, None, None, None),
        (14, None, "P14", "Delta", None, "Clothing", None, None, money("100.00"), None, None),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def sales(spark):
    rows = [
        ("SO1", 10, 1, d("2011-12-31"), None, None, money("25000.00"), 1, money("25000.00")),
        ("SO1", 12, 1, d("2011-12-31"), None, None, money("100.00"), 2, money("50.00")),
        ("SO2", 10, 1, d("2013-01-01"), None, None, money("25000.01"), 1, money("25000.01")),
        ("SO3", 11, 2, d("2012-01-31"), None, None, money("2500.00"), 1, money("2500.00")),
        ("SO4", 11, 2, d("2013-01-01"), None, None, money("2500.00"), 1, money("2500.00")),
        ("SO5", 11, 3, d("2013-01-15"), None, None, money("5000.00"), 200, money("25.00")),
        ("SO6", 12, 4, d("2013-06-01"), None, None, money("100.00"), 1, money("100.00")),
        ("SO7", 13, 98, d("2013-06-01"), None, None, money("0.00"), 1, money("0.00")),
        ("SO8", 99, 99, d("2013-07-01"), None, None, money("40.00"), 1, money("40.00")),
        ("SO9", 12, 4, None, None, None, money("7.00"), 1, money("7.00")),
    ]
    return spark.createDataFrame(rows, SALES)
