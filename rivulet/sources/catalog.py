"""Catalog tables that joins read without shuffling them: rows lie in buckets of the join key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rivulet.session import job_folder


def replace_bucketed(rows: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``rows`` as the new version of the catalog table ``name``, bucketed by ``key``.

    A version is a table of its own, with files in the job's shared folder, and ``name`` is a view of the
    newest one. So readers see the old rows or all new ones, a query that still reads the old version
    goes on, and ``rows`` may come from the table itself. There are as many buckets as the session has
    shuffle partitions, unless given: then a join on ``key`` moves only its other side.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    (
        rows.repartition(buckets, key)  # a bucket is then one file
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", job_folder(spark, version))
        .saveAsTable(version)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)
