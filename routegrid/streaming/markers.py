"""Small JSON markers that a streaming job keeps beside its output.

They are written and read through the Hadoop file system API from the
driver (no Spark job), like a stream's own offset and commit logs.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from routegrid.session import hadoop_fs


def write_marker(spark: SparkSession, path: str, value: dict) -> None:
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(json.dumps(value).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)
