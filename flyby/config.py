"""Session settings and shared working folders.

Jobs that write (tables, exports, streaming checkpoints) need a folder that
every executor can reach.  On a cluster that folder is the one named in
``spark.checkpoint.dir``; flyby reads it from the session and never falls
back to a machine-local folder when it is set.  Only when the setting is
absent and Spark runs on this machine alone (a laptop, a unit test) does flyby
create a private folder and name it as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings flyby relies on.  Partial JSON results make a wrongly typed leaf
# (a quoted number) NULL instead of discarding the whole feed document.
REQUIRED_CONF = {
    "spark.sql.json.enablePartialResults": "true",
}

# Settings recommended for large runs.  Results do not depend on the session
# time zone; UTC only makes day boundaries match the feed's dates.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "flyby",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with flyby's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the feed parser depends on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a private folder is created in local mode; on a
    cluster, whose executors could not see it, that is an error.  Either way the folder
    is made the context's checkpoint folder if it has none, so
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    if not root:
        root = tempfile.mkdtemp(prefix="flyby-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root (not created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Spark then knows its real size when it plans a join with it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_table_name(base: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{base}_{uuid.uuid4().hex[:10]}"
