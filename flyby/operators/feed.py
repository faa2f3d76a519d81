"""Parsing fetched feed payloads into documents, date lists and listings.

A *payload* is one fetch attempt: metadata plus the raw response body.  A
*good document* is a payload with status 200 whose body is one JSON object
with a ``near_earth_objects`` object whose values are all lists or NULL.

The body of a good document is parsed once, with the declared schema.  Spark's
partial JSON results make a wrongly typed leaf (a quoted diameter) NULL while any
structural fault (truncation, a date whose value is not a list, an error
object) leaves the whole map NULL, so "map is not NULL" is the goodness test.
A list element that is no object also fails this parse; such documents are
parsed again, element by element.
Undeclared fields are skipped by the parser and never materialised.

Scale notes: parsing is a narrow, per-row operation, so it runs in parallel
across payloads.  Copies of a payload (same ``payload_id``) are removed by
:func:`distinct_payloads` before the parse; it shuffles only the ids (and the
rare repeated rows), never the bodies of unique payloads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.config import apply_required_conf, stored
from flyby.functions import size_or_null
from flyby.schemas import DOCUMENT_DDL, RECORD_DDL

# Parser options: keep partial results, and treat the text "NaN" in a numeric
# field as the wrong JSON type (NULL), like any other quoted number.
FEED_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}

PAYLOAD_META = (
    "payload_id", "request_id", "run_date", "start_date", "end_date",
    "attempt", "http_status", "fetched_at", "landed_at",
)
# Record fields that hold texts.
TEXT_FIELDS = ("id", "name", "close_approach_date", "kilometers_per_second", "orbiting_body")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Keep one row per ``payload_id``; rows sharing an id are exact copies.

    The ids that occur more than once are found with an aggregate over the id
    column alone.  Rows with other ids stream through an anti-join and only
    the repeated rows are shuffled for deduplication.  The repeated ids are
    stored first, so Spark knows their size when it plans: while they are few,
    they are sent to every task and no body of a unique payload is shuffled.
    """
    repeated = stored(payloads.groupBy("payload_id").count()
                      .where(F.col("count") > 1).select("payload_id"), "repeated-payloads")
    once = payloads.join(repeated, "payload_id", "left_anti")
    copies = payloads.join(repeated, "payload_id", "left_semi").dropDuplicates(["payload_id"])
    return once.unionByName(copies)


def before_null(body: Column) -> Column:
    """The body as first element of a JSON list whose second is null.

    The list has two elements only if the body is one JSON value, without a
    second value or other text behind it.
    """
    return F.concat(F.lit("["), body, F.lit(",null]"))


def without_mistyped_texts(body: Column) -> Column:
    """The body with the keys of text fields renamed where their value is no text, so that the parser doesn't find them.

    Spark's parser would give a number or an object in a text field as its JSON
    text.  The patterns start with fixed text, which is found fast; only bodies
    with such a value are rewritten.
    """
    def patterns(keys: tuple[str, ...], starts: str) -> list[tuple[str, str]]:
        return [(key, rf'"{key}"(\s*+:\s*+[{starts}])') for key in keys]

    # "kilometers" is also the name of an object of diameters.
    mistyped = patterns(TEXT_FIELDS, r"-0-9tf\[{") + patterns(("kilometers",), r"-0-9tf\[")
    found = reduce(lambda a, b: a | b, (F.rlike(body, F.lit(pattern)) for _, pattern in mistyped))
    renamed = reduce(lambda text, m: F.regexp_replace(text, m[1], f'"not text: {m[0]}"$1'), mistyped, body)
    return F.when(found, renamed).otherwise(body)


def parse_body(body: Column | str = "body") -> Column:
    """The body parsed with the declared document schema.

    The map is NULL unless the body is one JSON object with lists of records.
    A list element that is no object gives a record of NULLs, and a value of the
    wrong JSON type a NULL.
    """
    body = F.col(body) if isinstance(body, str) else body
    text = before_null(without_mistyped_texts(body))
    loose = F.get(F.from_json(text, "array<struct<near_earth_objects:map<string,array<string>>>>",
                              FEED_JSON_OPTIONS), 0)["near_earth_objects"]
    by_element = F.transform_values(loose, lambda _, records: F.transform(
        records, lambda r: F.from_json(r, RECORD_DDL, FEED_JSON_OPTIONS)))

    def document(values: Column) -> Column:
        first = F.get(values, 0)
        return F.when((F.size(values) == 2) & F.get(values, 1).isNull(), F.struct(
            first["element_count"].alias("element_count"),
            F.coalesce(first["near_earth_objects"], by_element).alias("near_earth_objects")))

    parsed = F.from_json(text, f"array<{DOCUMENT_DDL}>", FEED_JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), document), 0)


def parse_documents(payloads: DataFrame, landed_only: bool = False,
                    keep_body: bool = False, dedupe: bool = False) -> DataFrame:
    """Payloads with status 200 (and landed, if asked), body parsed.

    Adds ``element_count`` and ``neo`` (the date-keyed map, NULL when the body
    is not a good document) and drops the body unless ``keep_body``.  Filters
    on status and landing come before the parse so they reach the Parquet
    scan; ``dedupe`` drops payload copies before the parse, so each body is
    parsed once.
    """
    apply_required_conf(payloads.sparkSession)
    cond = F.col("http_status") == 200
    if landed_only:
        cond = cond & F.col("landed_at").isNotNull()
    meta = [c for c in PAYLOAD_META if c in payloads.columns]
    rows = payloads.where(cond).select(*meta, "body")
    if dedupe:
        rows = distinct_payloads(rows)
    out = meta + (["body"] if keep_body else [])
    # The parse sits inside a one-element generator so that later filters on
    # its result cannot be pushed below it and re-run the parse.
    parsed = rows.select(*out, F.explode(F.array(parse_body("body"))).alias("_parsed"))
    return parsed.select(*out, F.col("_parsed.element_count").alias("element_count"),
                         F.col("_parsed.near_earth_objects").alias("neo"))


def good_documents(payloads: DataFrame, landed_only: bool = True,
                   dedupe: bool = True, keep_body: bool = False) -> DataFrame:
    """One row per good document: payload metadata, ``element_count``, ``neo``.

    ``landed_only`` keeps documents whose body was stored (``landed_at`` set),
    as the published layers require.  ``dedupe`` drops copies of a payload.
    """
    return (parse_documents(payloads, landed_only=landed_only, keep_body=keep_body,
                            dedupe=dedupe)
            .where(F.col("neo").isNotNull()))


def date_lists(docs: DataFrame, keep: tuple[str, ...] = ("payload_id",),
               outer: bool = False) -> DataFrame:
    """One row per document and date key: ``feed_date`` and its ``records`` list.

    With ``outer``, a document with an empty map keeps one row (NULL key).
    """
    explode = F.explode_outer if outer else F.explode
    return docs.select(*keep, explode("neo").alias("feed_date", "records"))


def listings(docs: DataFrame, keep: tuple[str, ...] = ("payload_id",),
             outer: bool = False) -> DataFrame:
    """One row per list element: ``feed_date``, 0-based ``pos`` and ``rec``.

    NULL and empty lists give no rows; a NULL element gives a row whose
    ``rec`` is NULL; a record listed twice gives two rows.  With ``outer``,
    every document and date key also keeps a placeholder row (``pos`` NULL)
    where it lists nothing, so per-document results can come from the same
    single pass over the records.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (date_lists(docs, keep, outer)
            .select(*keep, "feed_date", explode("records").alias("pos", "rec")))


def date_list_inventory(docs: DataFrame) -> DataFrame:
    """``payload_id, feed_date, n_listed``: the length of each date's list.

    NULL elements count; an empty list gives 0 and a NULL value gives NULL.
    """
    return (date_lists(docs)
            .select("payload_id", "feed_date", size_or_null("records").cast("int").alias("n_listed")))


def quarantine_reason() -> Column:
    """Why a parsed payload row is not a good document (NULL when it is one).

    The order of the checks decides the reported reason.  The variant parse
    that tells unparseable text from a misshapen feed runs only for rows that
    already failed, so good documents pay nothing for it.
    """
    status = F.col("http_status")
    v = F.try_parse_json(before_null(F.col("body")))
    one_value = F.try_variant_get(v, "$[1]", "variant").isNotNull() & F.try_variant_get(v, "$[2]", "variant").isNull()
    neo = F.try_variant_get(v, "$[0].near_earth_objects", "map<string,variant>")
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(status != 200, F.lit("http_error"))
            .when(F.col("neo").isNotNull(), F.lit(None).cast("string"))
            .when(v.isNull() | ~one_value, F.lit("not_json"))
            .when(neo.isNull(), F.lit("no_feed"))
            .otherwise(F.lit("bad_date_value")))


def classify_payloads(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every payload with ``neo`` parsed (status 200 only) and ``reason``.

    ``reason`` is NULL for good documents; landing is not considered.  The raw
    body is kept so that rejected responses can be stored for inspection.
    ``dedupe`` keeps one row per payload id, removed before the parse.
    """
    apply_required_conf(payloads.sparkSession)
    meta = [c for c in PAYLOAD_META if c in payloads.columns]
    rows = payloads.select(*meta, "body")
    if dedupe:
        rows = distinct_payloads(rows)
    parsed = rows.select(
        *meta, "body",
        F.explode(F.array(F.when(F.col("http_status") == 200, parse_body("body")))).alias("_parsed"))
    parsed = parsed.select(*meta, "body", F.col("_parsed.near_earth_objects").alias("neo"))
    return parsed.withColumn("reason", quarantine_reason())


def judged_documents(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good landed documents and all rejected payloads, ``(documents, rejected)``, from one stored parse.

    ``rejected`` has ``payload_id, reason, body``.  For jobs that publish both.
    """
    judged = stored(classify_payloads(payloads).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))),
                    "judged-payloads")
    return (judged.where("reason IS NULL AND landed_at IS NOT NULL").drop("reason", "body"),
            judged.where("reason IS NOT NULL").select("payload_id", "reason", "body"))


def quarantine_bad_documents(payloads: DataFrame) -> DataFrame:
    """``payload_id, reason, body`` for each payload that cannot yield records."""
    return (classify_payloads(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "reason", "body"))
