"""Read and write Hadoop SequenceFiles with 64-bit integer or string keys and values.

PySpark's own methods serialize every record to Python and write small integers as 32-bit values.
These functions call the equivalent methods of Spark's Scala API, which preserves the declared
types and keeps the records in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rangeloom.sources.scala_api import (
    class_tag,
    pair_encoder,
    pair_table,
    join_hadoop_paths,
    spark_class,
)

_CODECS = {
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}
# Maps each supported SQL type to its name in the Scala API.
_SCALA_NAMES = {"bigint": "long", "string": "string"}


def _scala_names(types: Sequence[str]) -> list[str]:
    if not set(types) <= set(_SCALA_NAMES):
        raise TypeError(f"sequence files hold {list(_SCALA_NAMES)}, not {list(types)}")
    return [_SCALA_NAMES[name] for name in types]


def write_sequence_files(
    df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write a DataFrame of two non-null columns, key and value, as one file per partition.

    ``compression`` selects a block compression codec: ``bzip2``, ``deflate``, ``lz4`` or
    ``snappy``.
    """
    spark = df.sparkSession
    if compression is not None and compression not in _CODECS:
        raise ValueError(f"compression is one of {list(_CODECS)}, not {compression!r}")
    type_names = _scala_names([dtype for _, dtype in df.dtypes])
    factory = spark_class(spark, "WritableFactory")
    factories = [getattr(factory, f"{name}WritableFactory")() for name in type_names]
    pair_rdd = getattr(df._jdf, "as")(pair_encoder(spark, type_names)).rdd()
    codec = spark._jvm.Class.forName(_CODECS[compression]) if compression else None
    spark_class(spark, "rdd.RDD").rddToSequenceFileRDDFunctions(
        pair_rdd, *[class_tag(spark)] * 2, *factories
    ).saveAsSequenceFile(str(path), spark._jvm.scala.Option.apply(codec))


def read_sequence_files(
    spark: SparkSession,
    paths: Sequence[str],
    types: Sequence[str] = ("string", "string"),
) -> DataFrame:
    """Read files or directories as ``rec_key`` and ``rec_value``. Fails on a type mismatch."""
    type_names = _scala_names(types)
    if not paths:
        return spark.createDataFrame([], f"rec_key {types[0]}, rec_value {types[1]}")
    converter = spark_class(spark, "WritableConverter")
    converters = [
        getattr(converter, f"{name}WritableConverterFn")() for name in type_names
    ]
    sc = spark._jsc.sc()
    pair_rdd = sc.sequenceFile(
        join_hadoop_paths(paths),
        sc.defaultMinPartitions(),
        *[class_tag(spark)] * 2,
        *converters,
    )
    return pair_table(spark, pair_rdd, type_names).toDF("rec_key", "rec_value")
