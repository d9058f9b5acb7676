"""Session helpers: shared work folders and reliable checkpoints.

Intermediate files (staged paths, written results, streaming checkpoints) go under the folder the
cluster names in ``spark.checkpoint.dir``, which must be visible to every executor. The setting is
read from the running session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc
    if not jsc.getCheckpointDir().isPresent():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


#: Folders that this process wrote, by their unique names.
_WRITTEN: dict[str, str] = {}


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job's files."""
    return f"{checkpoint_root(spark)}/follownet/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet under the shared checkpoint folder and read it back.

    Lost executors then never replay the lineage behind it, and the plan that reads it back is
    a plain file scan whose size estimate is the file size. (A ``checkpoint()`` would carry the
    old plan's size estimate forward, and in a loop that estimate compounds without bound.)
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    _WRITTEN[path.rsplit("/", 1)[1]] = path
    return spark.read.parquet(path)


def remove_own_folder(spark: SparkSession, df: DataFrame) -> None:
    """Delete the folders behind ``df`` that :func:`cut_lineage` wrote in this run, and nothing else."""
    jvm = spark.sparkContext._jvm
    for name in {path.rsplit("/", 2)[1] for path in df.inputFiles()}:
        written = _WRITTEN.pop(name, None) if name.startswith("stage-") else None
        if written:
            path = jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(app_name: str = "follownet", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on (AQE, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
