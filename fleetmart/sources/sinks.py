"""Table writers: full overwrite, partition refresh, exports and JDBC publication.

Writers are the only operators that run a job. Each takes its destination as
an argument. Paths name folders of files; a name without a slash is a catalog
table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fleetmart.functions.masking import Masker, mask_columns

log = logging.getLogger("fleetmart")


def _is_path(dest: str) -> bool:
    return "/" in dest or "\\" in dest or ":" in dest


def overwrite_table(df: DataFrame, dest: str, fmt: str = "parquet",
                    partitions: int | None = None, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Replace the whole table at ``dest``.

    ``partitions`` fixes the number of output files' writers (a round-robin
    repartition); by default adaptive execution sizes them. Without ``gather``
    each task writes the rows it has, which suits rows of a single partition
    value. Delta targets get schema merging.
    """
    out = df.repartition(partitions) if partitions else gathered(df, partition_by if gather else ())
    writer = out.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    if _is_path(dest):
        writer.save(dest)
    else:
        writer.saveAsTable(dest)


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each partition value in few tasks, so that a partition gets few files.

    Adaptive execution puts small partitions together and splits large ones.
    """
    return df.hint("rebalance", *keys) if keys else df


def refresh_partitions(df: DataFrame, dest: str, keys: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions (values of ``keys``) present in ``df``; leave the rest.

    Rerunning with the same input rewrites the same partitions with the same
    rows, so the table does not change.
    """
    writer = (gathered(df, keys).write.format(fmt).mode("overwrite").partitionBy(*keys)
                .option("partitionOverwriteMode", "dynamic"))
    if _is_path(dest):
        writer.save(dest)
    else:
        writer.insertInto(dest, overwrite=True)


def stored_rows(spark: SparkSession, path: str, schema: StructType, part: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if there is none yet.

    ``part`` names an integer partition column that ``schema`` lacks.
    """
    if part:
        schema = StructType([*schema.fields, StructField(part, IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


BUCKET_COL = "key_bucket"


def merge_by_key(rows: DataFrame, dest: str, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame],
                 start_empty: bool = False, buckets: int = 32) -> None:
    """Merge ``rows`` into the table at ``dest`` by ``keys``; keys that ``rows`` lack stay as they are.

    The table is partitioned by a hash of the keys, and only the partitions
    that ``rows`` touch are read and rewritten. ``reduce`` gets their stored
    and new rows together, told apart by the boolean ``incoming``, and returns
    one row per key without that column. ``start_empty`` drops what was stored.
    ``buckets`` must stay the same for the life of a table; take one for every few
    gigabytes that it is to hold. Adaptive execution deals a large bucket to several tasks.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    both = rows.withColumn("incoming", F.lit(True))
    stored = None if start_empty else stored_rows(rows.sparkSession, dest, rows.schema, BUCKET_COL)
    if stored is not None:
        touched = rows.select(bucket.alias(BUCKET_COL)).distinct()
        both = both.unionByName(stored.join(touched, BUCKET_COL, "left_semi")
                                .select(*rows.columns, F.lit(False).alias("incoming")))
    merged = reduce(both).withColumn(BUCKET_COL, bucket)
    if start_empty:
        overwrite_table(merged, dest, partition_by=[BUCKET_COL])
    else:
        refresh_partitions(merged, dest, [BUCKET_COL])


def export_dataset(df: DataFrame, dest: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Write an extract as Parquet, CSV or JSON files, partitioned by ``partition_by``.

    The folder is overwritten as a whole, so a rerun leaves the same export.
    """
    writer = gathered(df, partition_by).write.format(fmt).mode("overwrite").options(**(options or {}))
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.save(dest)


def publish_jdbc(df: DataFrame, url: str, table: str, policy: Mapping[str, Masker],
                 properties: Mapping[str, str] | None = None, num_partitions: int = 8,
                 batch_size: int = 10_000) -> DataFrame:
    """Mask ``df`` with ``policy`` and replace ``table`` in a SQL database.

    Masking is part of the same plan as the write, so no unmasked row leaves
    the job. The remote table is overwritten (truncated when it exists, so its
    definition and grants survive) by ``num_partitions`` parallel writers in
    batches. Returns the masked frame that was written.
    """
    masked = mask_columns(df, policy)
    (masked.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("truncate", "true").option("numPartitions", str(num_partitions))
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .save())
    return masked
