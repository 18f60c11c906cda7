"""Arrow types matching Spark column types, for ``mapInArrow`` output."""

import pyarrow as pa
from pyspark.sql import types as T


def arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.BinaryType):
        return pa.binary()
    if isinstance(dtype, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported column type: {dtype}")


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])
