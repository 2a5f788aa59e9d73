"""Saving fitted pipelines with their schemas, and logging training runs.

A model folder holds the Spark ``PipelineModel`` (``<path>/model``) and a
one-row signature table (``<path>/signature``) with the input and output
schemas as JSON.  Runs are appended to a Parquet table of parameters,
metrics and duration.  Everything goes through Spark writers, so the paths
may be on any shared file system.
"""

from __future__ import annotations

import json
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def save_model(spark: SparkSession, model: PipelineModel, path: str, input_schema: T.StructType,
               output_schema: T.StructType) -> str:
    """Write the model and its signature, replacing an earlier one at ``path``."""
    model.write().overwrite().save(f"{path}/model")
    sig = spark.createDataFrame([(input_schema.json(), output_schema.json())], "input string, output string")
    sig.coalesce(1).write.mode("overwrite").json(f"{path}/signature")
    return path


def model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/model/metadata")
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, T.StructType, T.StructType]:
    """The saved model and its input and output schemas; fails when nothing is saved at ``path``."""
    if not model_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    model = PipelineModel.load(f"{path}/model")
    sig = spark.read.json(f"{path}/signature").first()
    return model, T.StructType.fromJson(json.loads(sig["input"])), T.StructType.fromJson(json.loads(sig["output"]))


RUN_SCHEMA = "run_id string, experiment string, started_at double, duration_sec double, params string, metrics string"


def log_run(spark: SparkSession, path: str, experiment: str, run_id: str, started_at: float, params: dict,
            metrics: dict) -> DataFrame:
    """Append one run row (parameters, metrics, duration) to the run table at ``path``."""
    row = [(run_id, experiment, started_at, time.time() - started_at, json.dumps(params, sort_keys=True),
            json.dumps(metrics, sort_keys=True))]
    df = spark.createDataFrame(row, RUN_SCHEMA)
    df.write.mode("append").parquet(path)
    return df
