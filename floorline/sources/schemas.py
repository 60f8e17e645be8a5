"""Declared schemas of the raw tables. Readers never infer types."""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

# Daily listing observations; obs_date is stored as text.
OBSERVATIONS = StructType(
    [
        StructField("obs_id", LongType()),
        StructField("listing_id", StringType()),
        StructField("obs_date", StringType()),
        StructField("product_code", StringType()),
        StructField("product", StringType()),
        StructField("price", MONEY),
        StructField("suggested_price", MONEY),
        StructField("price_diff", MONEY),
        StructField("link", StringType()),
        StructField("seller", StringType()),
        StructField("group_name", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# Upstream streak state: open streak's first day (text) and its day count per listing.
STREAK_STATE = StructType(
    [
        StructField("listing_id", StringType()),
        StructField("first_day", StringType()),
        StructField("streak_days", LongType()),
    ]
)

# Monthly brand-blind export of every listing found.
BRAND_EXPORT = StructType(
    [
        StructField("listing_id", StringType()),
        StructField("obs_date", StringType()),
        StructField("product_code", StringType()),
        StructField("product", StringType()),
        StructField("price", MONEY),
        StructField("suggested_price", MONEY),
        StructField("link", StringType()),
        StructField("seller", StringType()),
        StructField("group_name", StringType()),
        StructField("brand", StringType()),
    ]
)

EXCLUDED_LISTINGS = StructType([StructField("listing_id", StringType())])

RECIPIENTS = StructType(
    [
        StructField("recipient", StringType()),
        StructField("client_slug", StringType()),
        StructField("cc", ArrayType(StringType())),
    ]
)

NOTICE_LOG = StructType(
    [
        StructField("listing_id", StringType()),
        StructField("level", IntegerType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("recipient", StringType()),
    ]
)

LEDGER_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TABLES = {
    "observations": OBSERVATIONS,
    "restricted_observations": OBSERVATIONS,
    "violation_state": STREAK_STATE,
    "restricted_state": STREAK_STATE,
    "brand_export": BRAND_EXPORT,
    "excluded_listings": EXCLUDED_LISTINGS,
    "recipients": RECIPIENTS,
    "notice_log": NOTICE_LOG,
    "ledger_lines": LEDGER_LINES,
}
