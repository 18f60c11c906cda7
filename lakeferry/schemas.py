"""Fixed schemas of the tables the jobs produce."""

from pyspark.sql import types as T

LEDGER_COLUMNS = ["id", "name", "url", "download_date", "status", "staging_path", "object_key"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("download_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("staging_path", T.StringType()),
        T.StructField("object_key", T.StringType()),
    ]
)

LINK_COLUMNS = ["page_id", "id", "name", "url"]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

RUN_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("links", T.LongType(), False),
        T.StructField("downloaded", T.LongType(), False),
        T.StructField("uploaded", T.LongType(), False),
    ]
)

# Ledger status values.
STAGED = "staged"
UPLOADED = "uploaded"
ERROR = "error"
MISSING = "missing"

# Column limits of the ledger table.
NAME_MAX_CHARS = 255
STATUS_MAX_CHARS = 50
