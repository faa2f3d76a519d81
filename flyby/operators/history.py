"""Views across snapshots: current approaches, versions, flips and diffs.

The same approach is listed by every overlapping window and re-fetches may
revise it.  "Current" means the version from the most recently fetched
document (then the greatest payload id, smallest date key, smallest list
position).  Picking it is a ``min_by`` aggregate with partial aggregation, so
a hot object is reduced on the map side before any shuffle, and replaying or
reordering documents cannot change the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flyby.config import shared_root, stored
from flyby.functions import strict_date
from flyby.operators import feed, layers
from flyby.operators.sequence import neighbors

CURRENT_COLUMNS = (
    "id", "close_approach_date", "asteroid_name", "absolute_magnitude", "avg_diameter_km",
    "is_hazardous", "velocity_kms", "miss_distance_km", "orbiting_body", "payload_id",
    "fetched_at",
)
DOCUMENT_COLUMNS = ("payload_id", "fetched_at", "landed_at", "run_date", "start_date", "end_date")
ATTRIBUTES = ("asteroid_name", "absolute_magnitude", "avg_diameter_km", "is_hazardous")


def newest_first_order() -> Column:
    """Sort key whose minimum is the newest version of a listing."""
    return F.struct((-F.unix_micros("fetched_at")).alias("t"), (-F.col("payload_id")).alias("p"),
                    F.col("feed_date").alias("d"), F.col("pos").alias("i"))


def document_order() -> Column:
    """Sort key of listings inside one document: date key, then list position."""
    return F.struct(F.col("feed_date").alias("d"), F.col("pos").alias("i"))


def silver_listings(docs: DataFrame, outer: bool = False, keep: tuple[str, ...] = DOCUMENT_COLUMNS) -> DataFrame:
    """Silver rows of good documents, with document metadata and list place.

    Columns: those of ``keep``, feed_date, pos, the silver columns, and
    orbiting_body of the first approach.
    With ``outer``, documents and date keys listing nothing keep a placeholder
    row (``pos`` NULL, silver columns NULL).
    """
    rows = feed.listings(docs, keep=keep, outer=outer)
    bronze = rows.select(*keep, "feed_date", "pos", *layers.bronze_columns("rec"),
                         layers.first_approach("rec").getField("orbiting_body").alias("orbiting_body"))
    return layers.to_silver(bronze)


def current_approaches(listed: DataFrame, keep_place: bool = False
                       ) -> tuple[DataFrame, DataFrame]:
    """Merge silver listings into one current row per (id, approach date).

    Returns ``(current, rejected)``: rows with a NULL id or a close-approach
    date that is not a valid yyyy-MM-dd date are set aside in ``rejected``
    (with a ``reason``) instead of being merged.  ``keep_place`` also keeps
    the winning listing's ``feed_date`` and ``pos``, so that stored current
    rows can be merged again with new listings and give the same result.
    """
    valid = is_mergeable()
    rejected = (listed.where(~valid)
                .withColumn("reason", F.when(F.col("id").isNull(), F.lit("null_id"))
                            .otherwise(F.lit("bad_approach_date"))))
    columns = CURRENT_COLUMNS + (("feed_date", "pos") if keep_place else ())
    return newest_versions(listed.where(valid), ["id", "close_approach_date"], columns), rejected


def is_mergeable() -> Column:
    """Whether a listing has an id and a valid approach date."""
    return F.col("id").isNotNull() & strict_date("close_approach_date").isNotNull()


def newest_versions(listed: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per ``keys`` with the newest listing's ``columns``."""
    values = [c for c in columns if c not in keys]
    return (listed.groupBy(*keys).agg(F.min_by(F.struct(*values), newest_first_order()).alias("v"))
            .select(*keys, *[F.col("v")[c].alias(c) for c in values]))


def per_document_attributes(listed: DataFrame, columns=ATTRIBUTES) -> DataFrame:
    """One row per (id, document): the values of the id's first listing in it."""
    return (listed.where(F.col("id").isNotNull())
            .groupBy("id", "payload_id", "fetched_at")
            .agg(F.min_by(F.struct(*columns), document_order()).alias("v"))
            .select("id", "payload_id", "fetched_at", *[F.col("v")[c].alias(c) for c in columns]))


def _same(cols: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def fetch_hour() -> Column:
    """Bucket of the document order (fetch time, payload id): the fetch hour.

    A bucket holds at most the documents fetched in one hour, however many
    documents an object or a window has in total.
    """
    return F.date_trunc("hour", "fetched_at")


def object_attribute_scd2(listed: DataFrame) -> DataFrame:
    """Versioned history (type-2) of each object's name, magnitude, diameter, flag.

    A version starts at an id's first document and whenever the attribute
    tuple differs from the previous document's (NULL equals NULL, numbers
    exactly).  Documents are ordered by fetch time, then payload id.  Listings
    are first reduced to one row per (id, document); the previous document of
    each id is then found per (id, fetch hour), so a hot object is spread over
    many tasks.
    """
    shared_root(listed.sparkSession)
    # One row per (id, document), checkpointed: the version search reads it
    # several times and must not parse the bodies again each time.
    return versions_from_observations(per_document_attributes(listed).checkpoint())


def versions_from_observations(per_doc: DataFrame) -> DataFrame:
    """Type-2 versions from one attribute row per (id, document)."""
    order = ["fetched_at", "payload_id"]
    with_prev = neighbors(per_doc, ["id"], order, fetch_hour(), list(ATTRIBUTES))
    cur = F.struct(*ATTRIBUTES)
    starts = with_prev.withColumn("cur", cur).where(
        F.col("prev").isNull() | ~_same(list(ATTRIBUTES), "prev", "cur")).drop("prev", "next", "cur")
    versions = neighbors(starts, ["id"], order, fetch_hour(), ["fetched_at"])
    return versions.select(
        "id", F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"), *ATTRIBUTES,
        F.col("next").isNull().alias("is_current"))


def hazard_flag_flips(listed: DataFrame) -> DataFrame:
    """Every change of an object's non-NULL hazard flag between its documents."""
    shared_root(listed.sparkSession)
    per_doc = (per_document_attributes(listed, ("is_hazardous",))
               .where(F.col("is_hazardous").isNotNull()).checkpoint())
    flagged = neighbors(per_doc, ["id"], ["fetched_at", "payload_id"], fetch_hour(),
                        ["is_hazardous"])
    return (flagged.withColumn("from_flag", F.col("prev.is_hazardous"))
            .where(F.col("from_flag").isNotNull() & (F.col("from_flag") != F.col("is_hazardous")))
            .select("id", "payload_id", "fetched_at", "from_flag",
                    F.col("is_hazardous").alias("to_flag")))


def snapshot_diff(listed: DataFrame) -> DataFrame:
    """Approaches added, removed or changed versus the previous snapshot of a window.

    ``listed`` holds outer silver listings (placeholders for documents that
    list nothing) with ``payload_id, start_date, end_date, fetched_at``.  One
    aggregation keys every document's approaches; the document sequence of
    each window is read from that same aggregate (one row per document,
    bucketed by fetch hour so a window fetched again and again is not one
    task), and the approach sets are matched with a full outer join on
    (predecessor, id, date).
    """
    silver = list(layers.SILVER_COLUMNS)
    value_cols = [c for c in silver if c not in ("id", "close_approach_date")]
    doc_cols = ["payload_id", "start_date", "end_date", "fetched_at"]
    shared_root(listed.sparkSession)
    # The keyed approaches feed four branches below; checkpointing them to
    # the shared folder parses the bodies once and cuts the lineage.
    keyed = (listed.groupBy(*doc_cols, "id", "close_approach_date")
             .agg(F.min_by(F.struct(*value_cols), document_order()).alias("v"))
             .checkpoint())
    meta = keyed.select(*doc_cols).distinct()
    pairs = (neighbors(meta, ["start_date", "end_date"], ["fetched_at", "payload_id"],
                       fetch_hour(), ["payload_id"])
             .where(F.col("prev").isNotNull())
             .select("start_date", "end_date", "payload_id",
                     F.col("prev.payload_id").alias("prev_payload_id")))
    approaches = (keyed.where(F.col("id").isNotNull() & F.col("close_approach_date").isNotNull())
                  .select("payload_id", "id", "close_approach_date", "v"))
    cur = approaches.join(pairs, "payload_id").alias("cur")
    old = (approaches.withColumnRenamed("payload_id", "prev_payload_id")
           .join(pairs, "prev_payload_id").alias("old"))
    keys = ["payload_id", "prev_payload_id", "start_date", "end_date", "id", "close_approach_date"]
    joined = cur.join(old, keys, "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"cur.v.{c}").eqNullSafe(F.col(f"old.v.{c}"))
    change = (F.when(F.col("old.v").isNull(), F.lit("added"))
              .when(F.col("cur.v").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("start_date", "end_date", "payload_id", "prev_payload_id", "id",
                    "close_approach_date", "change"))


def latest_snapshot_per_window(listed: DataFrame) -> DataFrame:
    """Newest good snapshot of each (start_date, end_date) and its size.

    ``listed`` holds outer listings (placeholders for documents that list
    nothing) with ``payload_id, start_date, end_date, fetched_at``; documents
    and their sizes come from one aggregation over them.
    """
    per_doc = (listed.groupBy("payload_id", "start_date", "end_date", "fetched_at")
               .agg(F.count("pos").alias("n_records"),
                    F.countDistinct(F.col("rec.id")).alias("n_objects")))
    return (per_doc.groupBy("start_date", "end_date")
            .agg(F.max_by(F.struct("payload_id", "fetched_at", "n_records", "n_objects"),
                          F.struct("fetched_at", "payload_id")).alias("d"))
            .select("start_date", "end_date", "d.payload_id", "d.fetched_at",
                    "d.n_records", "d.n_objects"))


def daily_trends_history(listed: DataFrame) -> DataFrame:
    """Per calendar date, the count from the newest snapshot whose window covers it.

    ``listed`` holds outer listings with ``payload_id, fetched_at, start_date,
    end_date``.  Each document is first reduced to one row carrying its
    per-date counts (a short array, at most one entry per approach date it
    lists); each row is then sent to every date of its window and the newest
    document wins per date.  One pass over the records, no join, and a busy
    date is merged map-side.
    """
    first_date = strict_date(layers.first_approach("rec").getField("close_approach_date"))
    per_date = (listed.select("payload_id", "fetched_at", "start_date", "end_date",
                              F.when(F.col("pos").isNotNull(), first_date).alias("d"),
                              F.col("pos").isNotNull().alias("listed"))
                .groupBy("payload_id", "fetched_at", "start_date", "end_date", "d")
                .agg(F.count(F.when(F.col("listed"), 1)).alias("n")))
    per_doc = (per_date.groupBy("payload_id", "fetched_at", "start_date", "end_date")
               .agg(F.collect_list(F.struct("d", "n")).alias("counts"))
               .select("payload_id", "fetched_at", "counts",
                       strict_date("start_date").alias("s"), strict_date("end_date").alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e"))))
    spread = per_doc.select("payload_id", "fetched_at", "counts",
                            F.explode(F.sequence("s", "e")).alias("approach_date"))
    n_on_date = F.aggregate(
        F.filter("counts", lambda x: x["d"] == F.col("approach_date")),
        F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"])
    return (spread.groupBy("approach_date")
            .agg(F.max_by(F.struct("payload_id", n_on_date.alias("object_count")),
                          F.struct("fetched_at", "payload_id")).alias("w"))
            .select("approach_date", "w.payload_id", "w.object_count"))


def trend_restatements(listed: DataFrame) -> DataFrame:
    """How often the published count of each approach date changed from run to run.

    ``listed`` holds outer listings with ``payload_id, run_date, landed_at,
    start_date, end_date``.  Each run date's newest document publishes a count
    for every date of its window, 0 where it lists nothing.  Listings are
    reduced to one row per document before runs are compared, so the window
    function sees one row per run and date.
    """
    doc = ["payload_id", "run_date", "landed_at", "start_date", "end_date"]
    first_date = strict_date(layers.first_approach("rec").getField("close_approach_date"))
    per_date = listed.groupBy(*doc, F.when(F.col("pos").isNotNull(), first_date).alias("d")).agg(F.count("pos").alias("n"))
    per_doc = per_date.groupBy(*doc).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("d").isNotNull(), F.struct("d", "n")))).alias("counts"))
    published = (per_doc.groupBy("run_date")
                 .agg(F.max_by(F.struct("start_date", "end_date", "counts"), F.struct("landed_at", "payload_id")).alias("p"))
                 .select("run_date", "p.counts", strict_date("p.start_date").alias("s"), strict_date("p.end_date").alias("e"))
                 .where(F.col("s") <= F.col("e"))
                 .select("run_date", "counts", F.explode(F.sequence("s", "e")).alias("approach_date"))
                 .select("run_date", "approach_date",
                         F.coalesce(F.try_element_at("counts", "approach_date"), F.lit(0)).cast("bigint").alias("n")))
    before = F.lag("n").over(Window.partitionBy("approach_date").orderBy("run_date"))
    return (published.withColumn("changed", before != F.col("n")).groupBy("approach_date")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.min("run_date").alias("first_run_date"),
                 F.min_by("n", "run_date").alias("first_count"), F.max("run_date").alias("last_run_date"),
                 F.max_by("n", "run_date").alias("last_count"), F.count(F.when(F.col("changed"), 1)).alias("n_changes")))


def archive_plan(docs: DataFrame) -> DataFrame:
    """Per good document, how many current approaches come from it, and whether none does.

    ``docs`` keep their ``body``, whose length is returned as ``body_chars``.
    Taking away the superseded documents leaves the current approaches as they
    are.  Only keys are stored between the two counts, so bodies are parsed once.
    """
    listed = feed.listings(docs.withColumn("body_chars", F.length("body").cast("bigint")).drop("body"),
                           keep=("payload_id", "fetched_at", "body_chars"), outer=True)
    keys = stored(listed.select("payload_id", "fetched_at", "body_chars", "feed_date", "pos", F.col("rec.id").alias("id"),
                                layers.first_approach("rec").getField("close_approach_date").alias("close_approach_date")),
                  "listed-keys")
    current = newest_versions(keys.where(is_mergeable()), ["id", "close_approach_date"], ("payload_id",))
    counts = current.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
    n_current = F.coalesce("n", F.lit(0)).cast("bigint")
    return (keys.select("payload_id", "body_chars").distinct().join(counts, "payload_id", "left")
            .select("payload_id", n_current.alias("n_current"), (n_current == 0).alias("superseded"), "body_chars"))


def risk_summary_by_run(listed: DataFrame) -> DataFrame:
    """The gold risk summary of each run date's newest landed snapshot.

    ``listed`` holds outer listings with ``payload_id, run_date, landed_at``.
    Listings are reduced to sums per (document, hazard flag), each document to
    one row holding those few sums, and each run date keeps its newest
    document's row -- one pass over the records, no join, and a run date
    fetched many times is merged map-side.
    """
    keep = ("payload_id", "run_date", "landed_at", "pos")
    silver = layers.to_silver(layers.to_bronze(listed, keep=keep))
    vel, diam = F.col("velocity_kms"), F.col("avg_diameter_km")
    parts = (silver.withColumn("listed", F.col("pos").isNotNull())
             .groupBy("payload_id", "run_date", "landed_at", "listed", "is_hazardous")
             .agg(F.sum(vel).alias("v_sum"), F.count(vel).alias("v_n"),
                  F.sum(diam).alias("d_sum"), F.count(diam).alias("d_n"),
                  F.count("id").alias("total_objects")))
    per_doc = (parts.groupBy("payload_id", "run_date", "landed_at")
               .agg(F.collect_list(F.struct("listed", "is_hazardous", "v_sum", "v_n", "d_sum",
                                            "d_n", "total_objects")).alias("parts")))
    newest = (per_doc.groupBy("run_date")
              .agg(F.max_by("parts", F.struct("landed_at", "payload_id")).alias("parts")))
    rows = newest.select("run_date", F.explode("parts").alias("p")).where(F.col("p.listed"))
    return rows.select(
        "run_date", F.col("p.is_hazardous").alias("is_hazardous"),
        F.when(F.col("p.v_n") > 0, F.col("p.v_sum") / F.col("p.v_n")).alias("avg_velocity"),
        F.when(F.col("p.d_n") > 0, F.col("p.d_sum") / F.col("p.d_n")).alias("avg_diameter"),
        F.col("p.total_objects").alias("total_objects"))


def upcoming_approaches(docs: DataFrame, as_of: date | None = None) -> DataFrame:
    """Approaches on or after ``as_of`` that any document lists, each as the newest document has it.

    Every place in a record's approach list counts.  ``as_of`` is by default the
    greatest run date of ``docs``, which are stored so that they are parsed once.
    """
    docs = stored(docs.select("payload_id", "run_date", "fetched_at", "neo"), "parsed-documents")
    as_of = as_of or docs.agg(F.max("run_date")).first()[0]
    keep = ("payload_id", "fetched_at", "feed_date", "pos", "asteroid_name", "is_hazardous")
    listed = (feed.listings(docs, keep=("payload_id", "fetched_at"))
              .withColumns({"asteroid_name": F.col("rec.name"), "is_hazardous": F.col("rec.is_potentially_hazardous_asteroid")}))
    day = strict_date("close_approach_date")
    coming = (layers.all_approaches(listed, keep).where(F.col("id").isNotNull() & (day >= F.lit(as_of))))
    order = F.struct(newest_first_order().alias("listing"), "approach_pos")
    values = ("asteroid_name", "is_hazardous", "miss_distance_km", "velocity_kms")
    return (coming.groupBy("id", "close_approach_date", "orbiting_body").agg(F.min_by(F.struct(*values), order).alias("v"))
            .select("id", "close_approach_date", "orbiting_body", *(F.col("v")[c].alias(c) for c in values),
                    F.date_diff(day, F.lit(as_of)).alias("days_until")))


def monthly_object_turnover(current: DataFrame) -> DataFrame:
    """Per month: objects that approached, new ones, and those that stayed or dropped out since the month before.

    The months of an object are gathered once; each then tells what it adds to the
    counts of that month and of the next.
    """
    months = (current.groupBy("id").agg(F.array_sort(F.collect_set(F.substring("close_approach_date", 1, 7))).alias("months")))

    def shifted(month: Column, by: int) -> Column:
        return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), by), "yyyy-MM")

    def counts(month: Column, **which: Column) -> Column:
        return F.struct(month.alias("month"), *(which.get(c, F.lit(False)).cast("bigint").alias(c)
                                                for c in ("n_objects", "n_new", "n_kept", "n_dropped")))

    here = F.transform("months", lambda m: counts(m, n_objects=F.lit(True), n_new=m == F.get("months", F.lit(0)),
                                                  n_kept=F.array_contains("months", shifted(m, -1))))
    after = F.transform("months", lambda m: counts(shifted(m, 1), n_dropped=~F.array_contains("months", shifted(m, 1))))
    return (months.select(F.inline(F.concat(here, after))).groupBy("month")
            .agg(*(F.sum(c).alias(c) for c in ("n_objects", "n_new", "n_kept", "n_dropped"))).where("n_objects > 0"))
