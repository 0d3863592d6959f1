"""Wrappers for Spark's Scala API, used where PySpark would serialize every record to Python."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def spark_class(spark: SparkSession, name: str) -> JavaClass:
    """Return the JVM class ``org.apache.spark.<name>``."""
    return getattr(spark._jvm, f"org.apache.spark.{name}")


def class_tag(spark: SparkSession) -> JavaObject:
    """Return the ``ClassTag`` that generic Scala methods require for reference types."""
    return getattr(spark._jvm, "scala.reflect.ClassTag").AnyRef()


def pair_encoder(spark: SparkSession, type_names: Sequence[str]) -> JavaObject:
    """Return a tuple encoder for two types, such as ``long`` and ``string``."""
    encoders = spark_class(spark, "sql.Encoders")
    return encoders.tuple(*[getattr(encoders, name.upper())() for name in type_names])


def pair_table(
    spark: SparkSession, pair_rdd: JavaObject, type_names: Sequence[str]
) -> DataFrame:
    """Convert a JVM pair RDD of the given types to a two-column DataFrame."""
    dataset = spark._jsparkSession.createDataset(
        pair_rdd, pair_encoder(spark, type_names)
    )
    return DataFrame(dataset.toDF(), spark)


def join_hadoop_paths(paths: Sequence[str]) -> str:
    """Join paths with commas, escaping any outside glob braces, which Hadoop would split on."""
    return ",".join(re.sub(r",(?![^{]*})", r"{\\,}", str(path)) for path in paths)


def chain_partitions(saved: DataFrame, spans: Sequence[range]) -> DataFrame:
    """Concatenate each range of a materialized DataFrame's partitions into one, in order.

    ``coalesce`` alone gives no control over which partitions are combined.
    """
    spark = saved.sparkSession
    source_rdd = saved._jdf.queryExecution().toRdd()

    def coalesce_span(span: range) -> JavaObject:
        if not span:
            return spark._jsc.parallelize([], 1).rdd()
        ids = spark._jvm.PythonUtils.toSeq(list(span))
        pruned_rdd = spark_class(spark, "rdd.PartitionPruningRDD").create(
            source_rdd, ids.toSet()
        )
        return pruned_rdd.toJavaRDD().coalesce(1).rdd()

    span_rdds = spark._jvm.PythonUtils.toSeq(list(map(coalesce_span, spans)))
    union_rdd = spark._jsc.sc().union(span_rdds, class_tag(spark))
    jdf = spark._jsparkSession.internalCreateDataFrame(
        union_rdd, saved._jdf.schema(), False
    )
    return DataFrame(jdf, spark)
