"""Paged JSON API responses: decoding, crawl walking and landing.

A crawl pages one endpoint from offset 0. At each offset the crawl's
response is its latest-requested status-200 row there. A response holding
fewer records than the page limit (an empty ``[]`` included) ends the crawl;
otherwise the next offset is this offset plus the records received. A crawl
is complete when every offset so reached has a response.

Bodies are decoded with native JSON functions and exploded in parallel. Only
page *metadata* (offset, record count, page id; a few numbers per page) is
used to follow a crawl, in ranges of offsets, so no task gets a whole crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.operators.dedup import latest_per_key
from stayflow.sources.crawl_chains import used_pages

OK = 200


# Spark's JSON functions rewrite numbers (1.10 becomes 1.1) and hand an array's
# strings and objects over alike. Both are told apart and kept by marking them in
# the JSON text first; the marks are code points that Unicode reserves for such use.
NUMBER, TEXT = "\ufdd0", "\ufdd1"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBERS = rf'(?s)\G((?:[^"0-9-]++|"{_STRING_REST})*+)(-?+[0-9][0-9.eE+-]*+)'
_OBJECT_LIKE_STRINGS = rf'(?s)\G((?:[^"]++|"(?!\s*+[{{\\]){_STRING_REST})*+)"({_STRING_REST})'


def array_elements(body: Column) -> Column:
    """A JSON array's elements as marked text; null for any other body."""
    marked = F.regexp_replace(body, _OBJECT_LIKE_STRINGS, f'$1"{TEXT}$2')
    marked = F.regexp_replace(marked, _NUMBERS, f'$1"{NUMBER}$2"')
    return F.from_json(marked, "array<string>")


def element_object(element: Column) -> Column:
    """The keys and value texts of an element that is an object; null for any other."""
    def plain(text: Column) -> Column:
        return F.translate(text, NUMBER + TEXT, "")

    def value(_, text: Column) -> Column:
        nested = F.regexp_replace(text, f'"{NUMBER}([^"]*+)"', "$1")
        return plain(F.when(text.rlike(r"^[{\[]"), nested).otherwise(text))

    parsed = F.when(element.startswith("{"), F.from_json(element, "map<string,string>"))
    return F.transform_values(F.transform_keys(parsed, lambda key, _: plain(key)), value)


def page_records(pages: DataFrame) -> DataFrame:
    """One row per JSON object in every status-200 page body.

    Columns: page_id, position (0-based array index), n_keys and fields, a
    map of key to value text (strings unquoted, other scalars exactly as the
    JSON has them, JSON nulls left out). Bodies that are not arrays and
    elements that are not objects contribute nothing.
    """
    ok = pages.where(F.col("http_status") == OK).select("page_id", array_elements(F.col("body")).alias("elements"))
    exploded = ok.select("page_id", F.posexplode("elements").alias("position", "element"))
    parsed = exploded.where(F.col("element").startswith("{")).select(
        "page_id", F.col("position").cast("int").alias("position"), element_object(F.col("element")).alias("obj"))
    # The parsed map keeps keys whose JSON value is null, so its size is the
    # object's key count; those keys are then left out of ``fields``.
    return parsed.where(F.col("obj").isNotNull()).select(
        "page_id", "position", F.size("obj").cast("int").alias("n_keys"),
        F.map_filter("obj", lambda k, v: v.isNotNull()).alias("fields"),
    )


def crawl_responses(pages: DataFrame) -> DataFrame:
    """The response of each crawl at each offset, with its record count.

    ``n_records`` is taken from the body unless the input already carries it
    (page metadata without bodies).
    """
    if "n_records" not in pages.columns:
        pages = pages.withColumn("n_records", F.coalesce(F.json_array_length("body"), F.lit(0)))
    ok = pages.where(F.col("http_status") == OK).select(
        "crawl_id", "endpoint_id", "page_offset", "page_limit", "requested_at", "page_id", "n_records")
    return latest_per_key(ok, ["crawl_id", "page_offset"], ["requested_at", "page_id"])


def crawl_ends(used: DataFrame) -> DataFrame:
    """How each crawl with a first page went: completeness, the offset it lacks, what ended it, records and pages."""
    last = F.max_by(F.struct("ended_by", "following"), "page_offset")
    ends = used.groupBy("crawl_id").agg(last.alias("last"), F.sum("n_records").alias("records"), F.count(F.lit(1)).cast("int").alias("pages"))
    complete = F.col("last.ended_by").isNotNull()
    return ends.select("crawl_id", complete.alias("complete"), F.when(~complete, F.col("last.following")).alias("missing_offset"),
                       F.col("last.ended_by").alias("ended_by"), "records", "pages")


def with_ends(crawls: DataFrame, ends: DataFrame) -> DataFrame:
    """Crawls with how they went; one without a response at offset 0 lacks just that."""
    return crawls.join(ends, "crawl_id", "left").withColumn(
        "missing_offset", F.when(F.col("complete").isNull(), 0).otherwise(F.col("missing_offset"))).fillna({"complete": False})


def crawl_status(pages: DataFrame, max_records: int | None = None) -> DataFrame:
    """One row per crawl in the page table: completeness and how paging ended."""
    return with_ends(pages.select("crawl_id").distinct(), crawl_ends(used_pages(crawl_responses(pages), max_records)))


def _with_feed(df: DataFrame, pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    # The endpoint table is a fixed configuration of a handful of feeds.
    crawl_endpoint = pages.select("crawl_id", "endpoint_id").distinct()
    feeds = endpoints.select("endpoint_id", "feed")
    return df.join(crawl_endpoint, "crawl_id", "left").join(feeds, "endpoint_id", "left")


def crawl_audit(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests, failures, records received, first/last request and completeness per crawl."""
    stats = pages.groupBy("crawl_id").agg(
        F.first("endpoint_id").alias("endpoint_id"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status").isNull() | (F.col("http_status") != OK)).alias("failed_requests"),
        F.sum(F.when(F.col("http_status") == OK, F.coalesce(F.json_array_length("body"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("records_received"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    status = crawl_status(pages).select("crawl_id", "complete")
    feeds = endpoints.select("endpoint_id", "feed")
    out = stats.join(status, "crawl_id", "left").join(feeds, "endpoint_id", "left")
    return out.select("crawl_id", "endpoint_id", "feed", "requests", "failed_requests",
                      "records_received", "first_request", "last_request",
                      F.coalesce("complete", F.lit(False)).alias("complete"))


def capped_scan(pages: DataFrame, endpoints: DataFrame, max_records: int | None = None) -> DataFrame:
    """Records, pages and stop reason of every complete crawl under an optional cap."""
    status = crawl_status(pages, max_records).where(F.col("complete"))
    out = _with_feed(status, pages, endpoints)
    return out.select("crawl_id", "feed", F.col("records").cast("bigint").alias("records"),
                      "pages", "ended_by")


def incomplete_crawls(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Crawls that cannot land, with the first offset lacking a response."""
    status = crawl_status(pages).where(~F.col("complete"))
    out = _with_feed(status, pages, endpoints)
    return out.select("crawl_id", "feed", "missing_offset")


def flatten_feed(records: DataFrame, keys: list[str]) -> DataFrame:
    """One string column per record key, plus the landing columns."""
    return records.select(
        "crawl_id", "source_seq",
        *[F.col("fields").getItem(k).alias(k) for k in keys])


def record_keys(records: DataFrame) -> list[str]:
    """The distinct keys seen in a feed's records (a short, schema-sized list)."""
    rows = records.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect()
    return sorted(r.k for r in rows)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Every page row decoded in one scan: one row per array element.

    Page metadata is repeated on each element row; a page without elements
    (an empty page, a failed request) keeps one row with a null
    ``position``, so the crawl walk and the crawl list still see it. Staging
    this once lets the walk and the record landing share a single read of
    the page table.
    """
    rows = pages.select(
        "page_id", "crawl_id", "endpoint_id", "page_offset", "page_limit", "requested_at", "http_status",
        F.when(F.col("http_status") == OK, array_elements(F.col("body"))).alias("elements"))
    rows = rows.withColumn("n_records", F.coalesce(F.size("elements"), F.lit(0)).cast("int"))
    out = rows.select("*", F.posexplode_outer("elements").alias("position", "element")).drop("elements")
    return out.withColumn("fields", F.map_filter(element_object(F.col("element")),
                                                 lambda k, v: v.isNotNull())).drop("element")


def land_crawled_feeds(pages: DataFrame, endpoints: DataFrame, out_dir: str) -> dict[str, str]:
    """Land every record of every complete crawl as flat raw feed tables.

    The page table is read once: its status-200 pages are decoded into a
    staged table, from which the crawl walk takes page metadata and the
    landing takes the records of complete crawls. Those are written with
    their keys as a map (``records``), and each feed as one string column per
    key seen (plus ``crawl_id`` and ``source_seq``), overwriting its previous
    landing; incomplete crawls are written alongside with the first offset
    lacking a response. Records of an endpoint without a feed name are only
    in ``records``. Returns the written paths by name.
    """
    from stayflow.session import join_path

    spark = pages.sparkSession
    staged_path = join_path(out_dir, "_decoded_pages")
    decode_pages(pages).write.mode("overwrite").parquet(staged_path)
    decoded = spark.read.parquet(staged_path)
    meta = decoded.select("page_id", "crawl_id", "endpoint_id", "page_offset", "page_limit",
                          "requested_at", "n_records", "http_status").dropDuplicates(["page_id"])
    walk = used_pages(crawl_responses(meta))
    ends = crawl_ends(walk)
    used = walk.join(ends.where("complete"), "crawl_id", "left_semi").select("page_id")
    feeds = endpoints.select("endpoint_id", "feed")
    records = (decoded.where(F.col("fields").isNotNull()).join(used, "page_id", "left_semi")
               .join(feeds, "endpoint_id", "left")
               .select("feed", "crawl_id", "page_offset", "position",
                       (F.col("page_offset") + F.col("position")).alias("source_seq"), "fields"))
    paths = {"records": join_path(out_dir, "records")}
    records.write.mode("overwrite").parquet(paths["records"])
    records = spark.read.parquet(paths["records"])
    for row in records.select("feed").where(F.col("feed").isNotNull()).distinct().collect():
        feed_records = records.where(F.col("feed") == row.feed)
        path = join_path(out_dir, row.feed)
        flatten_feed(feed_records, record_keys(feed_records)).write.mode("overwrite").parquet(path)
        paths[row.feed] = path
    incomplete = (with_ends(meta.select("crawl_id", "endpoint_id").distinct(), ends).where(~F.col("complete"))
                  .join(feeds, "endpoint_id", "left").select("crawl_id", "feed", "missing_offset"))
    path = join_path(out_dir, "incomplete_crawls")
    incomplete.write.mode("overwrite").parquet(path)
    paths["incomplete_crawls"] = path
    return paths
