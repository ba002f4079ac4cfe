"""JSON expressions: row documents and object-created notifications; number formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

_S3 = T.StructType([
    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
])
# A notification is {"Records": [...]}; a record is either a direct object event (s3) or a
# topic envelope (Sns) whose Message text is itself a direct notification.
DIRECT_EVENT = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([T.StructField("s3", _S3)]))),
])
EVENT = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("s3", _S3),
        T.StructField("Sns", T.StructType([T.StructField("Message", T.StringType())])),
    ]))),
])


def row_document(df: DataFrame) -> Column:
    """One JSON object per row, one member per column in column order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def object_keys(message: str | Column) -> Column:
    """Array of (bucket, key) structs for every object record of a notification.

    Reads all records, direct or wrapped in a topic envelope; malformed JSON and messages
    without Records give an empty array.
    """
    msg = F.col(message) if isinstance(message, str) else message
    records = F.from_json(msg, EVENT)["Records"]

    def record_objects(r: Column) -> Column:
        inner = F.from_json(r["Sns"]["Message"], DIRECT_EVENT)["Records"]
        direct = F.when(r["s3"].isNotNull(), F.array(r["s3"]))
        wrapped = F.transform(F.coalesce(inner, F.array()), lambda x: x["s3"])
        return F.coalesce(direct, wrapped)

    objs = F.flatten(F.transform(F.coalesce(records, F.array()), record_objects))
    return F.transform(
        F.filter(objs, lambda o: o.isNotNull()),
        lambda o: F.struct(o["bucket"]["name"].alias("bucket"), o["object"]["key"].alias("key")),
    )


def fixed2(c: str | Column) -> Column:
    """A number as text with exactly two decimals, rounded half up (4.125 gives '4.13')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.format_string("%.2f", F.round(col, 2)))
