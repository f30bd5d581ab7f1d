"""Merging landed vendor data into the stored clean tables.

Bars: an upsert keyed by (ticker, date); the newest fetch wins, so the stored
table keeps the winning ``fetched_at`` and ``payload_id`` and a later merge
replaces a row only with a newer fetch.  Re-running a merge is a no-op.

News: an insert-only merge keyed by (ticker, id); a null id is one key per
feed, so keys are compared null-safely.  Stored rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..sources.schemas import BAR_VALUE_COLUMNS
from .cleaning import invalid_reason
from .news import normalize_news_dates

BAR_KEY = ["ticker", "date"]
STORED_BAR_COLUMNS = ["ticker", "date", *BAR_VALUE_COLUMNS, "source", "fetched_at", "payload_id"]
STORED_NEWS_COLUMNS = ["ticker", "id", "published_utc", "date", "title", "description", "article_url", "origin",
                       "_arrival"]


def history_bars(clean: DataFrame) -> DataFrame:
    """Clean history bars in the stored layout (no fetch stamp)."""
    return clean.select(*BAR_KEY, *BAR_VALUE_COLUMNS).withColumns({
        "source": F.lit("history"),
        "fetched_at": F.lit(None).cast("timestamp"),
        "payload_id": F.lit(None).cast("long"),
    })


def payload_winners(rows: DataFrame) -> DataFrame:
    """Valid payload bars, one per (ticker, date): latest fetched_at, then larger payload_id."""
    valid = rows.withColumns({c: nan_to_null(c) for c in BAR_VALUE_COLUMNS}).where(invalid_reason().isNull())
    best = F.max(F.struct("fetched_at", "payload_id", "pos", *BAR_VALUE_COLUMNS)).alias("_w")
    return (valid.groupBy(*BAR_KEY).agg(best)
            .select(*BAR_KEY, *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
                    F.lit("payload").alias("source"), F.col("_w.fetched_at").alias("fetched_at"),
                    F.col("_w.payload_id").alias("payload_id")))


def merge_bars(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert ``winners`` into ``stored`` by (ticker, date); only a newer fetch replaces a row.

    Both sides are in the stored layout.  Newer means a greater (fetched_at, payload_id);
    history rows carry no stamp and always yield.
    """
    both = stored.select(*STORED_BAR_COLUMNS).unionByName(winners.select(*STORED_BAR_COLUMNS))
    stamp = F.struct(F.col("fetched_at"), F.col("payload_id"))
    best = F.max_by(F.struct(*[c for c in STORED_BAR_COLUMNS if c not in BAR_KEY]),
                    F.struct(F.col("fetched_at").isNotNull(), stamp)).alias("_b")
    return both.groupBy(*BAR_KEY).agg(best).select(*BAR_KEY, *[f"_b.{c}" for c in STORED_BAR_COLUMNS
                                                                 if c not in BAR_KEY])


def page_articles(page_rows: DataFrame) -> DataFrame:
    """Page items normalised as clean news, with their arrival order as a sortable stamp."""
    norm = normalize_news_dates(page_rows)
    return norm.withColumn("_arrival", F.struct("fetched_at", "request_id", "page_no", "pos", "page_id"))


def first_page_versions(articles: DataFrame) -> DataFrame:
    """Per (ticker, id) the earliest-arrived page version (its date may be NULL)."""
    first = F.min(F.struct("_arrival", "published_utc", "date", "title", "description", "article_url")).alias("_f")
    return articles.groupBy("ticker", "id").agg(first).select(
        "ticker", "id", "_f.published_utc", "_f.date", "_f.title", "_f.description", "_f.article_url",
        F.lit("pages").alias("origin"), "_f._arrival")


def history_news(clean: DataFrame) -> DataFrame:
    return clean.select("ticker", "id", "published_utc", "date", "title", "description", "article_url").withColumns({
        "origin": F.lit("history"),
        "_arrival": F.lit(None).cast(
            "struct<fetched_at:timestamp,request_id:bigint,page_no:int,pos:int,page_id:bigint>"),
    })


def _not_in_history(history: DataFrame, page_versions: DataFrame) -> DataFrame:
    """Page versions of the (ticker, id) that history lacks."""
    keys = history.select(F.col("ticker").alias("_k_ticker"), F.col("id").alias("_k_id"))
    key_match = (F.col("ticker") == F.col("_k_ticker")) & F.col("id").eqNullSafe(F.col("_k_id"))
    return page_versions.join(keys, key_match, "left_anti")


def merge_news(stored: DataFrame, page_versions: DataFrame) -> DataFrame:
    """The rows from pages that belong beside the history rows of ``stored``.

    One row per (ticker, id) that history lacks: its earliest-arrived page version.
    History rows never change, so they are not among the result, and only their keys are read.
    """
    values = [c for c in STORED_NEWS_COLUMNS if c not in ("ticker", "id")]
    pages = stored.where("origin <> 'history'").select(*STORED_NEWS_COLUMNS).unionByName(page_versions.select(*STORED_NEWS_COLUMNS))
    first = F.min_by(F.struct(*values), "_arrival").alias("_f")
    versions = pages.groupBy("ticker", "id").agg(first).select("ticker", "id", *[f"_f.{c}" for c in values])
    return _not_in_history(stored.where("origin = 'history'"), versions)


def insert_news(history: DataFrame, page_versions: DataFrame) -> DataFrame:
    """History rows unchanged plus the first page version of keys history lacks, when dated."""
    new = _not_in_history(history, page_versions).where(F.col("date").isNotNull())
    return history.select(*STORED_NEWS_COLUMNS).unionByName(new.select(*STORED_NEWS_COLUMNS))


# Reference SQL (DuckDB) for the two merges.
def _upsert_sql() -> tuple[str, str]:
    from ..sources.landing import ISO_INSTANT_SQL, PAGE_ITEMS_CTE, PAYLOAD_BARS_CTE
    from .cleaning import CLEAN_BARS_CTE, VALID_BAR_PREDICATE
    from .news import CLEAN_NEWS_CTE
    bars = f"""WITH {CLEAN_BARS_CTE}, {PAYLOAD_BARS_CTE},
valid_payload_bars AS (
  SELECT * FROM (
    SELECT payload_id, pos, ticker, fetched_at, date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM payload_bars)
  WHERE {VALID_BAR_PREDICATE}),
winners AS (
  SELECT * FROM valid_payload_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1)
SELECT ticker, date, open, high, low, close, volume, 'payload' AS source FROM winners
UNION ALL
SELECT c.ticker, c.date, c.open, c.high, c.low, c.close, c.volume, 'history' AS source FROM clean_bars c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.ticker = c.ticker AND w.date = c.date)"""
    news = f"""WITH {CLEAN_NEWS_CTE}, {PAGE_ITEMS_CTE},
page_versions AS (
  SELECT ticker, id, {ISO_INSTANT_SQL.format(x="published_utc")} AS published_utc, title, description, article_url,
         fetched_at, request_id, page_no, pos, page_id
  FROM page_items),
first_versions AS (
  SELECT ticker, id, published_utc, CAST(timezone('UTC', published_utc) AS DATE) AS date,
         coalesce(title, '') AS title, description, coalesce(article_url, '') AS article_url
  FROM page_versions
  QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY fetched_at, request_id, page_no, pos, page_id) = 1),
history AS (SELECT * FROM clean_news WHERE date IS NOT NULL)
SELECT ticker, id, published_utc, date, title, description, article_url, 'history' AS origin FROM history
UNION ALL
SELECT f.ticker, f.id, f.published_utc, f.date, f.title, f.description, f.article_url, 'pages' AS origin
FROM first_versions f
WHERE f.date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.ticker = f.ticker AND h.id IS NOT DISTINCT FROM f.id)"""
    return bars, news


UPSERT_BAR_PAYLOADS_SQL, UPSERT_NEWS_PAGES_SQL = _upsert_sql()
