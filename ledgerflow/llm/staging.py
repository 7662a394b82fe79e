"""Tables that several later steps read, written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.plans.workspace import new_run_dir

# Removes a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage, survives lost executors, and gives Spark the true
    size of the table for its choice of joins.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")  # nothing reads the shuffles behind a written table again
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
