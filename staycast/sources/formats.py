"""File-format names that need resolving at run time."""

from __future__ import annotations

# Avro ships as an external module; when its short name is not registered,
# the data source class can still be named directly.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def resolve_format(spark, fmt: str) -> str:
    """Return a format name Spark can load; falls back to Avro's class name."""
    if fmt != "avro":
        return fmt
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
    except Exception as exc:  # Avro module missing entirely
        raise RuntimeError("the spark-avro module is not on the classpath") from exc
    try:
        lookup = jvm.org.apache.spark.sql.execution.datasources.DataSource
        lookup.lookupDataSource("avro", spark._jsparkSession.sessionState().conf())
        return "avro"
    except Exception:
        return AVRO_CLASS
