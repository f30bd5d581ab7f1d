"""Landed vendor responses: bar payloads and news pages.

Both arrive as rows holding a ``results`` array.  Repeated landings of one
payload or page are exact copies and count once.  Flattening is a
``posexplode``; the arrival number of news items is a distributed global
numbering, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date_of_epoch_millis
from ..functions.ordering import global_row_number
from .warehouse import Warehouse

BAR_ROW_COLUMNS = ["payload_id", "pos", "ticker", "fetched_at", "date", "open", "high", "low", "close", "volume"]
NEWS_ROW_COLUMNS = ["page_id", "pos", "seq", "ticker", "request_id", "page_no", "fetched_at", "id",
                    "published_utc", "title", "description", "article_url"]


class NoBarsDelivered(RuntimeError):
    """The landed payloads hold no bar at all."""


def array_len(c) -> "Column":
    """Element count, 0 for a NULL array (whatever the session's size-of-null setting)."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def distinct_landings(df: DataFrame, key: str) -> DataFrame:
    """One row per landing id; repeated landings are exact copies."""
    return df.dropDuplicates([key])


def flatten_bar_payloads(payloads: DataFrame) -> DataFrame:
    """One raw bar row per delivered element, with its 1-based position in the payload."""
    distinct = distinct_landings(payloads, "payload_id")
    exploded = distinct.select("payload_id", "ticker", "fetched_at", F.posexplode("results").alias("_p", "_e"))
    return exploded.select(
        "payload_id", (F.col("_p") + 1).cast("int").alias("pos"), "ticker", "fetched_at",
        utc_date_of_epoch_millis(F.col("_e.t")).alias("date"),
        F.col("_e.o").alias("open"), F.col("_e.h").alias("high"), F.col("_e.l").alias("low"),
        F.col("_e.c").alias("close"), F.col("_e.v").alias("volume"))


def require_bars(rows: DataFrame) -> DataFrame:
    """Fail when the payloads delivered no bar (an empty vendor response is an error)."""
    if rows.isEmpty():
        raise NoBarsDelivered("landed payloads deliver no bar")
    return rows


def news_page_items(pages: DataFrame) -> DataFrame:
    """One row per delivered news item with its page's fetch fields and 1-based position."""
    distinct = distinct_landings(pages, "page_id")
    exploded = distinct.select("page_id", "ticker", "request_id", "page_no", "fetched_at",
                               F.posexplode("results").alias("_p", "_e"))
    return exploded.select(
        "page_id", (F.col("_p") + 1).cast("int").alias("pos"), "ticker", "request_id", "page_no", "fetched_at",
        F.col("_e.id").alias("id"), F.col("_e.published_utc").alias("published_utc"),
        F.col("_e.title").alias("title"), F.col("_e.description").alias("description"),
        F.col("_e.article_url").alias("article_url"))


def flatten_news_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One raw article row per delivered item; ``seq`` numbers items in arrival order.

    Arrival order is (fetched_at, request_id, page_no, pos); page_id only breaks exact ties.
    """
    items = news_page_items(pages)
    numbered = global_row_number(items, ["fetched_at", "request_id", "page_no", "pos", "page_id"], warehouse, "seq")
    return numbered.select(*NEWS_ROW_COLUMNS)


def news_page_chain_check(pages: DataFrame) -> DataFrame:
    """Per fetch (request_id): page count, gaps, broken next links, null pages, items, complete."""
    distinct = distinct_landings(pages, "page_id")
    agg = distinct.groupBy("request_id").agg(
        F.max("page_no").alias("max_page_no"),
        F.collect_list(F.struct("page_no", F.col("next_url").isNull().alias("last_link"))).alias("_links"),
        F.first("ticker", ignorenulls=True).alias("ticker"),
        F.count_distinct("page_no").alias("n_pages"),
        F.count_if(F.col("results").isNull()).alias("null_result_pages"),
        F.sum(array_len(F.col("results"))).cast("long").alias("n_items"))
    # Pages per fetch are few, so link checks run on the fetch's small page list.
    bad = F.size(F.filter("_links", lambda p: (p["last_link"] & (p["page_no"] < F.col("max_page_no")))
                          | (~p["last_link"] & (p["page_no"] == F.col("max_page_no"))))).cast("long")
    out = agg.withColumns({
        "missing_pages": (F.col("max_page_no") - F.col("n_pages")).cast("long"),
        "bad_links": bad,
    })
    return out.withColumn("complete", (F.col("missing_pages") == 0) & (F.col("bad_links") == 0)).select(
        "request_id", "ticker", "n_pages", "max_page_no", "missing_pages", "bad_links",
        "null_result_pages", "n_items", "complete")


def complete_fetch_pages(pages: DataFrame, chain_report: DataFrame) -> DataFrame:
    """Pages of complete fetches only; incomplete fetches are held back from ingestion."""
    ok = chain_report.where(F.col("complete")).select("request_id")
    return pages.join(ok, "request_id", "left_semi")


def payload_quality_report(payloads: DataFrame) -> DataFrame:
    """Per ticker: payloads, repeated landings, errors, count mismatches, null values, late landings."""
    per_id = payloads.groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("ticker").alias("ticker"),
        F.first("status").alias("status"), F.first("results_count").alias("results_count"),
        F.first("fetched_at").alias("fetched_at"), F.first("results").alias("results"))
    # Payloads per ticker grow with the calendar (one fetch per weekday), not with data volume.
    w = Window.partitionBy("ticker").orderBy("payload_id")
    earlier_max = F.max("fetched_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    null_elems = array_len(F.filter("results", lambda e: e["o"].isNull() | e["h"].isNull() | e["l"].isNull()
                                    | e["c"].isNull() | e["v"].isNull()))
    flagged = per_id.withColumns({
        "_late": F.coalesce(F.col("fetched_at") < earlier_max, F.lit(False)),
        "_mismatch": F.coalesce(F.col("results_count"), F.lit(-1))
                     != array_len(F.col("results")),
        "_null_elems": null_elems,
    })
    return flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("payloads"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeat_rows"),
        F.count_if(F.col("status") == "ERROR").alias("error_payloads"),
        F.count_if(F.col("_mismatch")).alias("count_mismatch"),
        F.sum("_null_elems").cast("long").alias("null_value_elements"),
        F.count_if(F.col("_late")).alias("late_landings"))



# Reference SQL (DuckDB) for the landing jobs.
ISO_INSTANT_SQL = (r"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?"
                   r"(Z|[+-]\d{{2}}:\d{{2}})') THEN TRY_CAST({x} AS TIMESTAMPTZ) END")

PAYLOAD_BARS_CTE = """
payloads AS (SELECT DISTINCT ON (payload_id) * FROM bar_payloads ORDER BY payload_id),
payload_elements AS (
  SELECT payload_id, ticker, fetched_at, UNNEST(range(1, len(results) + 1)) AS pos, UNNEST(results) AS e
  FROM payloads WHERE results IS NOT NULL),
payload_bars AS (
  SELECT payload_id, pos::INTEGER AS pos, ticker, fetched_at,
         DATE '1970-01-01' + CAST(floor(e.t / 86400000) AS INTEGER) AS date,
         e.o AS open, e.h AS high, e.l AS low, e.c AS close, e.v AS volume
  FROM payload_elements)"""

INGEST_BAR_PAYLOADS_SQL = f"WITH {PAYLOAD_BARS_CTE} SELECT * FROM payload_bars"

PAGE_ITEMS_CTE = f"""
pages AS (SELECT DISTINCT ON (page_id) * FROM news_pages ORDER BY page_id),
page_elements AS (
  SELECT page_id, ticker, request_id, page_no, fetched_at, UNNEST(range(1, len(results) + 1)) AS pos,
         UNNEST(results) AS e
  FROM pages WHERE results IS NOT NULL),
page_items AS (
  SELECT page_id, pos::INTEGER AS pos, ticker, request_id, page_no, fetched_at, e.id AS id,
         e.published_utc AS published_utc, e.title AS title, e.description AS description,
         e.article_url AS article_url
  FROM page_elements)"""

INGEST_NEWS_PAGES_SQL = f"""WITH {PAGE_ITEMS_CTE}
SELECT page_id, pos, row_number() OVER (ORDER BY fetched_at, request_id, page_no, pos, page_id) AS seq, ticker,
       request_id, page_no, fetched_at, id, published_utc, title, description, article_url
FROM page_items"""

NEWS_PAGE_CHAIN_CHECK_SQL = """WITH pages AS (SELECT DISTINCT ON (page_id) * FROM news_pages ORDER BY page_id),
marked AS (SELECT *, max(page_no) OVER (PARTITION BY request_id) AS mx FROM pages),
per_fetch AS (
  SELECT request_id, any_value(ticker) AS ticker, count(DISTINCT page_no) AS n_pages, max(page_no) AS max_page_no,
         count(*) FILTER (WHERE (next_url IS NULL AND page_no < mx) OR (next_url IS NOT NULL AND page_no = mx))
           AS bad_links,
         count(*) FILTER (WHERE results IS NULL) AS null_result_pages,
         coalesce(sum(coalesce(len(results), 0)), 0) AS n_items
  FROM marked GROUP BY request_id)
SELECT request_id, ticker, n_pages, max_page_no, max_page_no - n_pages AS missing_pages, bad_links,
       null_result_pages, n_items, (max_page_no - n_pages = 0 AND bad_links = 0) AS complete
FROM per_fetch"""

PAYLOAD_QUALITY_REPORT_SQL = """WITH copies AS (SELECT payload_id, count(*) AS n FROM bar_payloads GROUP BY payload_id),
payloads AS (SELECT DISTINCT ON (payload_id) * FROM bar_payloads ORDER BY payload_id),
flagged AS (
  SELECT p.ticker, p.status, c.n,
         p.results_count IS DISTINCT FROM coalesce(len(p.results), 0) AS mismatch,
         coalesce(len(list_filter(p.results, lambda e: e.o IS NULL OR e.h IS NULL OR e.l IS NULL OR e.c IS NULL
                                               OR e.v IS NULL)), 0) AS null_elements,
         coalesce(p.fetched_at < max(p.fetched_at) OVER (PARTITION BY p.ticker ORDER BY p.payload_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM payloads p JOIN copies c ON p.payload_id = c.payload_id)
SELECT ticker, count(*) AS payloads, sum(n) - count(*) AS repeat_rows,
       count(*) FILTER (WHERE status = 'ERROR') AS error_payloads, count(*) FILTER (WHERE mismatch) AS count_mismatch,
       sum(null_elements) AS null_value_elements, count(*) FILTER (WHERE late) AS late_landings
FROM flagged GROUP BY ticker"""
