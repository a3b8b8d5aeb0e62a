"""Column lists and Spark types shared by the ratings and listing flows."""

from pyspark.sql import types as T

# The eleven columns the ratings cleaner keeps, in their output order.
RATING_COLUMNS = (
    "_id",
    "RSN",
    "YEAR_BUILT",
    "PROPERTY_TYPE",
    "WARDNAME",
    "SITE_ADDRESS",
    "CONFIRMED_STOREYS",
    "CONFIRMED_UNITS",
    "SCORE",
    "LATITUDE",
    "LONGITUDE",
)

# Measure columns and the type each is cast to; also the order in which the
# sequential outlier filter treats them.
RATING_INT_COLUMNS = ("CONFIRMED_STOREYS", "CONFIRMED_UNITS")
RATING_DOUBLE_COLUMNS = ("SCORE", "LATITUDE", "LONGITUDE")
RATING_MEASURES = RATING_INT_COLUMNS + RATING_DOUBLE_COLUMNS

RAW_RATINGS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RATING_COLUMNS])

CLEAN_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType()
            if c in RATING_INT_COLUMNS
            else T.DoubleType()
            if c in RATING_DOUBLE_COLUMNS
            else T.StringType(),
        )
        for c in RATING_COLUMNS
    ]
)

# Envelope of one message on the listing topic, as a Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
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

# The nine flat listing fields, in the order the flattener emits them.
LISTING_FIELDS = (
    "id",
    "title",
    "description",
    "url",
    "location",
    "date",
    "price",
    "furnished",
    "petsallowed",
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("furnished", T.BooleanType()),
        T.StructField("petsallowed", T.BooleanType()),
    ]
)

# Fingerprint state: one row per (month, id).
STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_key", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)
