"""Incremental maintenance of the object attribute versions (type-2 history).

Two tables are kept under a root folder: the observations (one attribute row
per id and document) and the versions derived from them.  Merging new
snapshots appends their observations (a replayed snapshot adds nothing new)
and rebuilds the versions of only the ids those snapshots list; every other
id keeps its stored versions untouched.  A snapshot fetched earlier than ones
already merged is placed by its fetch time, so arrival order never matters.
Each merge writes new version folders and repoints both catalog tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from flyby.operators import history


def merge_versions(listed: DataFrame, root: str, name: str) -> DataFrame:
    """Merge silver listings into the versions table ``name``; return it read back."""
    spark = listed.sparkSession
    obs_name = f"{name}_observations"
    tag = uuid.uuid4().hex[:12]
    root = root.rstrip("/")
    # The new observations are written once and read back, so the snapshots
    # are parsed once however many times the steps below use them.
    incoming = f"{root}/incoming-{tag}"
    history.per_document_attributes(listed).write.parquet(incoming)
    new_obs = spark.read.parquet(incoming)
    if spark.catalog.tableExists(name):
        all_obs = (spark.table(obs_name).unionByName(new_obs)
                   .dropDuplicates(["id", "payload_id"]))
        touched = new_obs.select("id").distinct()
        rebuilt = history.versions_from_observations(all_obs.join(touched, "id", "left_semi"))
        kept = spark.table(name).join(touched, "id", "left_anti")
        versions = kept.unionByName(rebuilt)
    else:
        all_obs = new_obs.dropDuplicates(["id", "payload_id"])
        versions = history.versions_from_observations(all_obs)
    # Both tables are written before either is repointed, so a failure
    # leaves the stored pair as it was.
    obs_folder, ver_folder = f"{root}/observations-{tag}", f"{root}/versions-{tag}"
    all_obs.write.mode("errorifexists").parquet(obs_folder)
    versions.write.mode("errorifexists").parquet(ver_folder)
    for table, folder in ((obs_name, obs_folder), (name, ver_folder)):
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    return spark.table(name)
