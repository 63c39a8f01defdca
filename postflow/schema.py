"""The post record, the shapes it takes on each path, and the cleaning constants.

A post record has eleven fields. Clients send them as JSON; the topic carries them
as UTF-8 JSON message values; the serving table stores them cleaned by the legacy
stream rules; the long-term table stores them cleaned by the unified rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a post record, in their declared order.
POST_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Fields carried as 32-bit integers; every other post field is text.
INT_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(f for f in POST_FIELDS if f not in INT_FIELDS)

# Optional extra key naming the posting profile (a 64-bit integer).
PROFILE_FIELD = "profile_id"

# Placeholder texts that clients send instead of a missing value, per field.
PLACEHOLDERS = {
    "follower_count": "User Info Error",
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

# Prefix that clients put in front of the save folder; removed wherever it occurs.
SAVE_MARKER = "Local save in "

# Byte-order mark that the archiver writes before each JSON object.
BOM = "﻿"

POST_RECORD = T.StructType(
    [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType())
        for f in POST_FIELDS
    ]
)

# Messages as a stream source (or its file stand-in) delivers them.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The serving table, appended by the stream cleaning job.
SERVING_ROW = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.IntegerType()),
        T.StructField("tag_list", T.ArrayType(T.StringType())),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
SERVING_COLUMNS = tuple(f.name for f in SERVING_ROW.fields)

# Columns of a batch-cleaned record (index and downloaded are dropped).
BATCH_CLEAN_COLUMNS = (
    "category",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
)

POST_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ARCHIVE_OBJECT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)
