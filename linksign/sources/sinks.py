"""Writers for run outputs: predictions, fitted pipelines and link tables.

Outputs are replaced only on request; by default an existing output makes the
write fail, so runs with different settings can never overwrite each other.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write Parquet; fails if ``path`` exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if something is stored at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(path)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline (scaler, weights and classifier together)."""
    w = model.write()
    if overwrite:
        w = w.overwrite()
    w.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
