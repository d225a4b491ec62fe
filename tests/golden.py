"""A ten-row ledger covering range boundaries, NULL rate and commission, a move of 0,
a negative amount and truncation.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from ledgerlake.sources import schemas
from ledgerlake.sources.tables import Ledger

START = dt.datetime(2019, 6, 1, 14, 0, 0)
END = dt.datetime(2019, 6, 5, 14, 0, 0)

CURRENCIES = [(1, "RUB", D("1.00000")), (2, "USD", D("63.12347")), (3, "XXX", None)]
COUNTRIES = [(1, "Alpha"), (2, "Beta")]
TYPES = [(1, "deposit", None), (2, "transfer", D("1.37")), (3, "withdrawal", D("2.50")),
         (4, "unused", D("0.00"))]
USERS = [(1, 2, 1), (2, 1, 1), (3, 1, 2), (4, 3, 2)]


def t(s):
    return dt.datetime.fromisoformat(s)


OPERATIONS = [
    (1, t("2019-06-01 13:59:59"), 1, 1, 1, D("10")),
    (2, t("2019-06-01 14:00:00"), 1, 2, -1, D("1234.56789")),
    (3, t("2019-06-02 00:00:00"), 2, 1, 1, D("100")),
    (4, t("2019-06-02 12:00:00"), 3, 3, -1, D("200")),
    (5, t("2019-06-03 09:30:00"), 4, 3, -1, D("50")),
    (6, t("2019-06-03 18:00:00"), 1, 2, 1, D("0.00001")),
    (7, t("2019-06-04 23:59:59"), 3, 2, 0, D("40")),
    (8, t("2019-06-05 00:00:00"), 1, 1, 1, D("5")),
    (9, t("2019-06-05 14:00:00"), 3, 3, -1, D("-0.33333")),
    (10, t("2019-06-05 14:00:01"), 2, 2, -1, D("70")),
]


def golden_ledger(spark, operations=OPERATIONS) -> Ledger:
    return Ledger(spark.createDataFrame(operations, schemas.OPERATIONS),
                  spark.createDataFrame(USERS, schemas.USERS),
                  spark.createDataFrame(CURRENCIES, schemas.CURRENCIES),
                  spark.createDataFrame(COUNTRIES, schemas.COUNTRIES),
                  spark.createDataFrame(TYPES, schemas.TYPE_OPERS))
