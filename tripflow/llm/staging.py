"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts the lineage, so a lost executor costs one re-read instead of all earlier
steps, and it gives the next plan true sizes to choose its joins by.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripflow.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
