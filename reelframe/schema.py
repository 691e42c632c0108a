"""Column names and declared schemas of the catalog tables."""

from pyspark.sql import types as T

ID = "row_id"

# Columns of a raw catalog line, in delivery order.
RAW_COLUMNS = [
    "row_id", "show_id", "type", "title", "director", "cast", "country",
    "date_added", "release_year", "rating", "duration", "listed_in", "description",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("show_id", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("director", T.StringType(), True),
        T.StructField("cast", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("date_added", T.StringType(), True),
        T.StructField("release_year", T.IntegerType(), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("duration", T.StringType(), True),
        T.StructField("listed_in", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

# Columns the cleaning step adds, in order.
DERIVED_COLUMNS = ["year_added", "month_added", "duration_value", "duration_unit", "genres"]
CLEAN_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Columns the serving table adds to the clean catalog.
SERVING_COLUMNS = CLEAN_COLUMNS + ["primary_genre", "primary_country", "director_known"]

SEED_SCHEMA = "seed_id bigint, list_id bigint, priority int, title string"
REQUEST_SCHEMA = (
    "request_id bigint, primary_genre string, secondary_genre string, "
    "primary_country string, rating string, release_year int, year_added int"
)
PREDICTION_SCHEMA = (
    "prediction_id bigint, row_id bigint, model string, label string, "
    "prediction string, p_movie double"
)
STOP_TERM_SCHEMA = "term string"

MOVIE = "Movie"
SHOW = "TV Show"
UNKNOWN = "Unknown"
NOT_GIVEN = "Not Given"


def text_columns(df, exclude=(ID,)):
    """Names of the string columns of df, in order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
