"""Datasets bucketed and sorted by join key, so they can be joined without a shuffle.

The bucketing columns include a salt, which spreads a hot key across files and tasks.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rangeloom import settings
from rangeloom.operators.key_joins import (
    SALTED_KEY,
    CountedDatasets,
    Datasets,
    SaltedSides,
    unpivot_slots,
)
from rangeloom.sources.filesystem import Location

_LAYOUT_FILE = "_layout.json"
_DATASET, _KEYS = "dataset_", "keys"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only supports bucketing through its catalog.

    The table is dropped on exit, which leaves its data files in place.
    """
    name = f"rangeloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame, path: str, buckets: int, by: Sequence[str] = SALTED_KEY
) -> None:
    """Write one Parquet file per bucket, bucketed and sorted on ``by`` (default: key and salt)."""
    writer = rows.repartition(buckets, *by).write.bucketBy(buckets, *by)
    with _temp_table_name(rows.sparkSession) as name:
        writer.sortBy(*by).saveAsTable(name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    buckets: int,
    by: Sequence[str] = SALTED_KEY,
) -> DataFrame:
    """Read `write_bucketed` output from a directory or glob pattern as one bucketed table."""
    keys = ", ".join(by)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def write_joinable(
    datasets: Datasets,
    path: str,
    buckets: int | None = None,
    *,
    inner_only: bool = False,
) -> None:
    """Write each dataset as one sorted Parquet file per bucket, along with layout metadata.

    Unless ``inner_only`` is set, also write the table of all keys for outer and override joins.
    """
    salted = CountedDatasets(datasets).salted()
    root = Location(salted.keys.sparkSession, path).qualified()
    buckets = buckets or settings.get_shuffle_partitions(root.spark)
    tables = {f"{_DATASET}{name}": side for name, side in zip(datasets, salted.sides)}
    if not inner_only:
        tables[_KEYS] = salted.keys
    for name, table in tables.items():
        write_bucketed(table, str(root / name), buckets)
    schemas = {
        name: table.schema.toNullable().toDDL() for name, table in tables.items()
    }
    (root / _LAYOUT_FILE).write_text(
        json.dumps({"buckets": buckets, "tables": schemas})
    )


def read_joined(spark: SparkSession, path: str, how: str) -> DataFrame:
    """Return the ``inner``, ``outer`` or ``override`` join of `write_joinable` output."""
    root = Location(spark, path).qualified()
    layout = json.loads((root / _LAYOUT_FILE).read_bytes())
    tables = {
        name: read_bucketed(spark, str(root / name), schema_ddl, layout["buckets"])
        for name, schema_ddl in layout["tables"].items()
    }
    keys_df = tables.pop(_KEYS, None)
    salted = SaltedSides(keys_df, list(tables.values()))
    if how == "inner":
        return salted.join(how)
    if keys_df is None:
        raise ValueError(f"{path} was stored for inner joins only")
    if how == "override":
        return unpivot_slots(
            salted.winners(), [name.removeprefix(_DATASET) for name in tables]
        )
    return salted.join(how)
