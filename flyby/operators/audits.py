"""Audits of fetching, landing and document content.

These read document metadata (one row per payload) or per-record rows and
finish in one or two hash aggregations.  Windows are used only over
document metadata or over calendar days, never over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flyby.functions import size_or_null, strict_date
from flyby.operators import feed

# An exposed credential: the query parameter name and the key's characters.
API_KEY_PATTERN = r"api_key=([A-Za-z0-9-]+)"


def element_count_check(docs: DataFrame) -> DataFrame:
    """Declared ``element_count`` versus the number of list elements per document."""
    n_listed = F.aggregate(
        F.map_values("neo"), F.lit(0).cast("bigint"),
        lambda acc, lst: acc + F.coalesce(size_or_null(lst), F.lit(0)).cast("bigint"))
    return docs.select(
        "payload_id", F.col("element_count").cast("bigint").alias("element_count"),
        n_listed.alias("n_listed")).withColumn(
        "matches", F.coalesce(F.col("element_count") == F.col("n_listed"), F.lit(False)))


def api_key_exposures(payloads: DataFrame) -> DataFrame:
    """Per payload with an exposed key: occurrences and distinct key values.

    Key values are only counted, never returned.
    """
    keys = F.regexp_extract_all(F.col("body"), F.lit(API_KEY_PATTERN), 1)
    found = (payloads.where(F.col("body").isNotNull())
             .select("payload_id", keys.alias("keys"))
             .where(F.size("keys") > 0))
    found = feed.distinct_payloads(found)
    return found.select(
        "payload_id",
        F.size("keys").cast("bigint").alias("n_exposures"),
        F.size(F.array_distinct("keys")).cast("bigint").alias("distinct_keys"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """``payload_id, n_masked, body`` of documents with every API key in the text replaced."""
    return docs.select("payload_id", F.regexp_count("body", F.lit(API_KEY_PATTERN)).cast("bigint").alias("n_masked"),
                       redact_api_keys(F.col("body")).alias("body"))


def redact_api_keys(c: Column) -> Column:
    """The text with every key value replaced, so it can be logged or shared."""
    return F.regexp_replace(c, API_KEY_PATTERN, "api_key=REDACTED")


def fetch_attempt_audit(classified: DataFrame) -> DataFrame:
    """Per fetched window: attempts, good, failed, landed good, first/last fetch, last status.

    ``classified`` is :func:`flyby.operators.feed.classify_payloads` output,
    one row per distinct payload.
    """
    good = F.col("reason").isNull()
    return (classified.groupBy("start_date", "end_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(good & F.col("landed_at").isNotNull(), 1)).alias("landed_good"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.struct("http_status"), F.struct("fetched_at", "payload_id")).alias("last"))
        .select("start_date", "end_date", "attempts", "good",
                (F.col("attempts") - F.col("good")).alias("failed"), "landed_good",
                "first_fetched_at", "last_fetched_at",
                F.col("last.http_status").alias("last_status")))


def window_coverage_gaps(payloads: DataFrame, docs: DataFrame) -> DataFrame:
    """Maximal runs of uncovered calendar dates between the first and last requested dates.

    Coverage is aggregated to distinct dates before anything else; the final
    run detection works on at most one row per calendar day of the span.
    """
    s, e = strict_date("start_date"), strict_date("end_date")
    span = (payloads.select(s.alias("s"), e.alias("e"))
            .agg(F.min("s").alias("lo"), F.max("e").alias("hi")))
    covered = (docs.select(strict_date("start_date").alias("s"), strict_date("end_date").alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
               .distinct()
               .select(F.explode(F.sequence("s", "e")).alias("d")).distinct())
    calendar = (span.where(F.col("lo") <= F.col("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("d")))
    gaps = calendar.join(covered, "d", "left_anti")
    # Consecutive dates share (date - rank); one row per uncovered day.
    island = F.date_sub("d", F.row_number().over(Window.orderBy("d")).cast("int"))
    return (gaps.withColumn("island", island).groupBy("island")
            .agg(F.min("d").alias("gap_start"), F.max("d").alias("gap_end"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .select("gap_start", "gap_end", "n_days"))


def late_landings(payloads: DataFrame) -> DataFrame:
    """Landed snapshots that landed after a snapshot of a later run date.

    For each landed row, the greatest run date among rows that landed strictly
    earlier is a running maximum in landing order.  Landing times are reduced to
    one row each first, then to one per minute and per day, so even a bulk load
    of a whole day is spread over many tasks.
    """
    landed = (feed.distinct_payloads(
        payloads.where(F.col("landed_at").isNotNull())
        .select("payload_id", "run_date", "fetched_at", "landed_at"))
        .withColumn("t", F.unix_micros("landed_at")))
    micros_per_minute, micros_per_day = 60_000_000, 86_400_000_000

    def before(times: DataFrame, unit: str, within: list[str], name: str) -> DataFrame:
        """``times`` with the greatest run date of earlier units ``within`` the same larger one."""
        earlier = (Window.partitionBy(*within) if within else Window).orderBy(unit)
        return times.withColumn(name, F.max("newest").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))

    times = (landed.groupBy("t").agg(F.max("run_date").alias("newest"))
             .withColumn("minute", F.floor(F.col("t") / micros_per_minute))
             .withColumn("day", F.floor(F.col("t") / micros_per_day)))
    minutes = times.groupBy("day", "minute").agg(F.max("newest").alias("newest"))
    days = minutes.groupBy("day").agg(F.max("newest").alias("newest"))
    earlier = (before(times, "t", ["minute"], "in_minute").drop("newest")
               .join(before(minutes, "minute", ["day"], "in_day").select("minute", "in_day"), "minute")
               .join(before(days, "day", [], "on_days").select("day", "on_days"), "day"))
    newest = F.greatest("in_minute", "in_day", "on_days")
    return (landed.join(earlier.select("t", newest.alias("newest")), "t")
            .withColumnRenamed("newest", "newer_run_date")
            .where(F.col("newer_run_date") > F.col("run_date"))
            .select("payload_id", "run_date", "landed_at", "newer_run_date",
                    F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at"))
                            / F.lit(micros_per_day)).cast("int").alias("lag_days")))


def published_freshness(payloads: DataFrame, docs: DataFrame) -> DataFrame:
    """Which snapshot the published tables showed at the end of each day (UTC), and how many days it lagged.

    The days run from the first to the last run date of ``payloads``; ``docs``
    are the good landed documents.  Each landing day is reduced to its newest
    snapshot first, so the running maximum sees one row per day.
    """
    newest = F.struct("run_date", F.unix_micros("landed_at").alias("landed"), "payload_id")
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    landed = docs.groupBy(day.alias("day")).agg(F.max(newest).alias("newest"))
    days = (payloads.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("asked")))
    shown = F.max("newest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (days.join(landed, "day", "full").withColumn("shown", shown).where("asked")
            .select("day", "shown.payload_id", F.col("shown.run_date").alias("live_run_date"),
                    F.date_diff("day", "shown.run_date").alias("days_behind")))


def approach_date_mismatch(bronze_listed: DataFrame) -> DataFrame:
    """Records listed under a date key other than their first approach's date."""
    d = F.col("close_approach_date")
    return (bronze_listed.where(d.isNotNull() & (d != F.col("feed_date")))
            .select("payload_id", "feed_date", "pos", "id", "close_approach_date"))


def duplicate_listings(bronze_listed: DataFrame) -> DataFrame:
    """Ids listed more than once within one document, with their date keys."""
    return (bronze_listed.where(F.col("id").isNotNull())
            .groupBy("payload_id", "id")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.array_sort(F.collect_set("feed_date")).alias("feed_dates"))
            .where(F.col("n_listings") > 1))


def name_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Names used by several ids and ids listed under several names.

    Each distinct (id, name) pair is read once and emitted twice -- keyed by
    name with the id as member, and keyed by id with the name as member -- so
    both reports come from one aggregation; member lists hold distinct
    values only.
    """
    pairs = (bronze.where(F.col("id").isNotNull() & F.col("asteroid_name").isNotNull())
             .select("id", "asteroid_name").distinct())
    sides = pairs.select(F.explode(F.array(
        F.struct(F.lit("name_many_ids").alias("kind"), F.col("asteroid_name").alias("key"),
                 F.col("id").alias("member")),
        F.struct(F.lit("id_many_names").alias("kind"), F.col("id").alias("key"),
                 F.col("asteroid_name").alias("member")))).alias("s"))
    return (sides.groupBy("s.kind", "s.key")
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.array_sort(F.collect_list("s.member")).alias("members"))
            .where(F.col("n_members") > 1)
            .select("kind", "key", "n_members", "members"))


def stored_vs_feed_drift(stored: DataFrame, current: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare each stored row with the current feed version of its approach."""
    cur = current.select(
        F.col("id").alias("c_id"), F.col("close_approach_date").alias("c_date"),
        "asteroid_name", F.col("absolute_magnitude").alias("c_mag"),
        F.col("avg_diameter_km").alias("c_diam"), F.col("is_hazardous").alias("c_haz"),
        F.col("velocity_kms").alias("c_vel"), F.col("miss_distance_km").alias("c_dist"))
    s = stored.withColumn("s_id_text", F.col("id").cast("string")).withColumn(
        "s_date_text", F.date_format("close_approach_date", "yyyy-MM-dd"))
    joined = s.join(cur, (F.col("s_id_text") == F.col("c_id"))
                    & (F.col("s_date_text") == F.col("c_date")), "left")
    matched = F.col("c_id").isNotNull()

    def num_differs(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        both_nan = F.isnan(x) & F.isnan(y)
        rel = F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
        value = (F.when(x.isNull() & y.isNull(), False)
                 .when(x.isNull() | y.isNull(), True)
                 .when(both_nan, False)
                 .when(F.isnan(x) | F.isnan(y), True)
                 .otherwise(rel))
        return F.when(matched, value)

    def differs(a: str, b: str) -> Column:
        return F.when(matched, ~F.col(a).eqNullSafe(F.col(b)))

    return joined.select(
        "id", matched.alias("matched"),
        differs("name", "asteroid_name").alias("name_differs"),
        num_differs("absolute_magnitude", "c_mag").alias("magnitude_differs"),
        num_differs("est_diameter_km_min_avg", "c_diam").alias("diameter_differs"),
        differs("is_hazardous", "c_haz").alias("hazard_differs"),
        num_differs("velocity_km_s", "c_vel").alias("velocity_differs"),
        num_differs("miss_distance_km", "c_dist").alias("distance_differs"))


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Undeclared record fields, named at their shallowest undeclared level.

    Records are those of good landed documents.  Each is read once more as a map of
    raw JSON text at every declared container level, so every key present is
    seen and compared with the declared keys.
    """
    raw = F.get(F.from_json(feed.before_null(F.col("body")), "array<struct<near_earth_objects:map<string,array<string>>>>",
                            feed.FEED_JSON_OPTIONS), 0)["near_earth_objects"]
    recs = (feed.good_documents(payloads, keep_body=True)
            .select("payload_id", F.explode(raw).alias("feed_date", "lst"))
            .select("payload_id", F.explode("lst").alias("text"))
            .select("payload_id", F.from_json("text", "map<string,string>", feed.FEED_JSON_OPTIONS).alias("r"))
            .where(F.col("r").isNotNull()))

    def sub_map(parent: Column) -> Column:
        return F.from_json(parent, "map<string,string>", feed.FEED_JSON_OPTIONS)

    def sub_list(parent: Column) -> Column:
        return F.from_json(parent, "array<map<string,string>>", feed.FEED_JSON_OPTIONS)

    def undeclared(m: Column, prefix: str, declared: list[str]) -> Column:
        keys = F.transform(F.filter(F.map_keys(m), lambda k: ~k.isin(*declared)),
                           lambda k: F.concat(F.lit(prefix), k))
        return F.coalesce(keys, F.array().cast("array<string>"))

    ed = sub_map(F.col("r")["estimated_diameter"])
    km = sub_map(ed["kilometers"])
    approaches = sub_list(F.col("r")["close_approach_data"])
    approach_paths = F.flatten(F.transform(approaches, lambda a: F.concat(
        undeclared(a, "close_approach_data[].",
                   ["close_approach_date", "relative_velocity", "miss_distance", "orbiting_body"]),
        undeclared(sub_map(a["relative_velocity"]), "close_approach_data[].relative_velocity.",
                   ["kilometers_per_second"]),
        undeclared(sub_map(a["miss_distance"]), "close_approach_data[].miss_distance.",
                   ["kilometers"]))))
    paths = F.concat(
        undeclared(F.col("r"), "", ["id", "name", "absolute_magnitude_h",
                                    "is_potentially_hazardous_asteroid", "estimated_diameter",
                                    "close_approach_data"]),
        undeclared(ed, "estimated_diameter.", ["kilometers"]),
        undeclared(km, "estimated_diameter.kilometers.",
                   ["estimated_diameter_min", "estimated_diameter_max"]),
        F.coalesce(approach_paths, F.array().cast("array<string>")))
    per_record = recs.select("payload_id", F.explode(F.array_distinct(paths)).alias("field_path"))
    return per_record.groupBy("field_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("payload_id").alias("n_documents"))


def landing_latency(payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per fetch month: responses fetched, landed, never landed, and landing delay.

    Delays are seconds from ``fetched_at`` to ``landed_at`` over landed
    payloads; the median and 90th percentile use a mergeable quantile sketch.
    """
    rows = feed.distinct_payloads(
        payloads.select("payload_id", "fetched_at", "landed_at", "http_status"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (rows.withColumn("fetch_month", F.date_format("fetched_at", "yyyy-MM"))
            .groupBy("fetch_month")
            .agg(F.count(F.lit(1)).alias("n_fetched"),
                 F.count("landed_at").alias("n_landed"),
                 F.count(F.when((F.col("http_status") == 200) & F.col("landed_at").isNull(), 1))
                 .alias("n_ok_never_landed"),
                 q.alias("q"), F.max(delay).alias("max_delay_s"))
            .select("fetch_month", "n_fetched", "n_landed", "n_ok_never_landed",
                    F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p90_delay_s"),
                    "max_delay_s"))
