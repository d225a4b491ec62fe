"""Declared schemas of every stored table.

Types follow the source DDL: unsigned 16-bit keys widen to INT, unsigned 32-bit
ids to BIGINT, money stays in its exact DECIMAL type, timestamps are naive
wall-clock times (TIMESTAMP_NTZ).
"""

from pyspark.sql import types as T

OPERATIONS = T.StructType([
    T.StructField("id_operation", T.LongType()),
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("id_user", T.LongType()),
    T.StructField("id_type_oper", T.IntegerType()),
    T.StructField("move", T.ByteType()),
    T.StructField("amount_oper", T.DecimalType(19, 5)),
])

USERS = T.StructType([
    T.StructField("id_user", T.LongType()),
    T.StructField("id_currency", T.IntegerType()),
    T.StructField("id_country", T.IntegerType()),
])

CURRENCIES = T.StructType([
    T.StructField("id_currency", T.IntegerType()),
    T.StructField("name_currency", T.StringType()),
    T.StructField("base_rate", T.DecimalType(15, 5)),
])

CURRENCY_RATES = T.StructType([
    T.StructField("id_rate", T.LongType()),
    T.StructField("id_currency", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("base_rate", T.DecimalType(15, 5)),
])

COUNTRIES = T.StructType([
    T.StructField("id_country", T.IntegerType()),
    T.StructField("name_country", T.StringType()),
])

TYPE_OPERS = T.StructType([
    T.StructField("id_type_oper", T.IntegerType()),
    T.StructField("name_oper", T.StringType()),
    T.StructField("comission", T.DecimalType(5, 2)),
])

LOG_CHECK_USER = T.StructType([
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("id_user", T.LongType()),
    T.StructField("id_action", T.IntegerType()),
    T.StructField("incoming_params", T.StringType()),
    T.StructField("other_params", T.StringType()),
    T.StructField("message", T.ShortType()),
])

OPERATION_INBOX = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("dt", T.StringType()),
    T.StructField("id_user", T.StringType()),
    T.StructField("id_type_oper", T.StringType()),
    T.StructField("move", T.StringType()),
    T.StructField("amount_oper", T.StringType()),
])

MEASURE_TYPE = T.DecimalType(38, 14)
MEASURES = ["turnover", "turnover_debit", "turnover_credit", "commission",
            "net", "net_debit", "net_credit"]

DAILY_SUMMARY = T.StructType(
    [T.StructField("report_date", T.DateType()),
     T.StructField("id_country", T.IntegerType()),
     T.StructField("id_type_oper", T.IntegerType())]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES])

SCHEMAS = {
    "operations": OPERATIONS,
    "users": USERS,
    "currencies": CURRENCIES,
    "currency_rates": CURRENCY_RATES,
    "countries": COUNTRIES,
    "type_opers": TYPE_OPERS,
    "log_check_user": LOG_CHECK_USER,
    "operation_inbox": OPERATION_INBOX,
}

OPERATION_COLUMNS = [f.name for f in OPERATIONS.fields]
