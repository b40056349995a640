"""Writers: clean tables, extracts, submissions and versioned feature tables.

Writers never overwrite: each call writes a new folder, and a failed job
leaves no ``_SUCCESS`` marker, so readers only see complete output.

A published feature table lives at ``<store>/revision=<rev>/<snapshot>``.
Publishing a revision again adds a newer snapshot, which readers then pick;
older snapshots and other revisions stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.readers import CSV_FORMAT
from basketwise.sources.workspace import exists, list_dirs, new_run_dir, run_stamp


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as parquet to a path that must not exist yet; returns the path."""
    df.write.mode("errorifexists").parquet(path)
    return path


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet into a new folder of the workspace and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of re-running
    the plan) and gives several consumers one computed copy.  Unlike an RDD
    checkpoint it computes the plan once and stores it column-wise.
    """
    path = write_parquet(df, new_run_dir(df.sparkSession, job))
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, key: str, buckets: int, job: str, dealt: bool = False) -> DataFrame:
    """Write ``df`` as a table in ``buckets`` parts by ``key``, each sorted by it, and read it back.

    Tables with the same key and number of buckets join, and group by the key, without
    another shuffle.  The files lie in a new folder of the workspace, under a new table name.
    ``dealt`` tells that the rows of ``df`` lie in so many parts by the key already.
    """
    path = new_run_dir(df.sparkSession, job)
    name = "clustered_" + path.rsplit("/", 1)[1].replace("-", "_").lower()
    placed = (df if dealt else df.repartition(buckets, key)).write.bucketBy(buckets, key).sortBy(key)
    placed.option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header row to a new folder."""
    df.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
    return path


def write_submission(sub: DataFrame, path: str) -> str:
    """Write ``order_id,products`` as CSV with a header row (one file per task)."""
    return write_csv(sub.select("order_id", "products"), path)


def publish_revision(df: DataFrame, store: str, revision: str) -> str:
    """Publish ``df`` as ``revision`` of the table at ``store``; returns the snapshot path."""
    path = f"{store.rstrip('/')}/revision={revision}/{run_stamp()}"
    return write_parquet(df, path)


def load_revision(spark: SparkSession, store: str, revision: str) -> DataFrame:
    """Read the newest complete snapshot of ``revision``; an unknown revision is an error."""
    base = f"{store.rstrip('/')}/revision={revision}"
    for snap in reversed(list_dirs(spark, base)):
        if exists(spark, f"{base}/{snap}/_SUCCESS"):
            return spark.read.parquet(f"{base}/{snap}")
    raise FileNotFoundError(f"no published snapshot of revision {revision!r} under {store}")
