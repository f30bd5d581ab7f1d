"""Cleaning of raw company news feeds.

An article appears once per company feed that mentions it.  Within a feed the
first-arrived row of each id wins (null ids form one key per feed), and only
then are undated rows dropped.  As for bars, "first per key" is a partial
aggregation so a feed that holds a large share of all rows is combined
map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parse_iso_instant, utc_date_of_instant

CLEAN_NEWS_COLUMNS = ["seq", "ticker", "id", "published_utc", "date", "title", "description", "article_url"]


def normalize_news_dates(news: DataFrame) -> DataFrame:
    """Parse ``published_utc`` text into a UTC instant and day; blank null titles and links.

    Rows are never removed.  Columns other than those four pass through.  A feed
    without publication times has no dates.
    """
    if "published_utc" not in news.columns:
        news = news.withColumn("published_utc", F.lit(None).cast("string"))
    instant = parse_iso_instant("published_utc")
    out = news.withColumn("published_utc", instant).withColumn("date", utc_date_of_instant("published_utc"))
    for c in ("title", "article_url"):
        if c in news.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return out


def dedup_news(news: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Smallest-seq row of each (ticker, id); null ids are one key per ticker.

    A feed without ids is keyed by its links; without either, every row stays.

    The first seq per key is a hash aggregation over three narrow columns
    (combined map-side, so a hot key never gathers in one task); the rows
    themselves are then kept by a semi-join on the unique seq.
    """
    key = next((c for c in ("id", "article_url") if c in news.columns), None)
    if "id" not in news.columns:
        news = news.withColumn("id", F.lit(None).cast("string"))
    keep = [c for c in (keep or news.columns) if c not in ("seq", "ticker", "id")]
    rows = news.select("seq", "ticker", "id", *keep)
    if key is None:
        return rows
    # A missing link is an empty one.
    value = F.col(key) if key == "id" else F.coalesce(F.col(key), F.lit(""))
    firsts = news.groupBy("ticker", value.alias("key")).agg(F.min("seq").alias("seq")).select("seq")
    return rows.join(firsts, "seq", "left_semi")


def clean_news(raw: DataFrame) -> DataFrame:
    """The clean news table: dated, normalised, first copy per feed and id."""
    cols = [c for c in ("published_utc", "title", "description", "article_url") if c in raw.columns]
    ids = [c for c in ("id",) if c in raw.columns]
    first = dedup_news(raw.select("seq", "ticker", *ids, *cols))
    normalized = normalize_news_dates(first)
    for c in ("title", "description", "article_url"):
        if c not in normalized.columns:
            normalized = normalized.withColumn(c, F.lit(None if c == "description" else "").cast("string"))
    return normalized.where(F.col("date").isNotNull()).select(*CLEAN_NEWS_COLUMNS)


def clean_news_keys(raw: DataFrame) -> DataFrame:
    """The clean news rows without their text: (seq, ticker, id, published_utc, date).

    The same rows as ``clean_news``.  Consumers that only score and count
    articles use it so the dedup never sorts or shuffles titles and bodies.
    """
    # Without ids the links are the key.
    key = "id" if "id" in raw.columns else "article_url"
    first = dedup_news(raw.select("seq", "ticker", *[c for c in (key, "published_utc") if c in raw.columns]))
    return normalize_news_dates(first).where(F.col("date").isNotNull())


def news_text(news: DataFrame) -> DataFrame:
    """Classifier input: title + '. ' + description (null parts read as empty)."""
    title = F.coalesce(F.col("title"), F.lit("")) if "title" in news.columns else F.lit("")
    if "description" in news.columns:
        text = F.concat(title, F.lit(". "), F.coalesce(F.col("description"), F.lit("")))
    else:
        text = title
    return news.withColumn("text", text)


def article_counts_by_month(raw: DataFrame) -> DataFrame:
    """Distinct ids per (ticker, UTC month) among rows with a parsed instant and an id.

    Counted exactly in two aggregation stages: (ticker, month, id) keys are
    deduplicated map-side and shuffled, then counted per (ticker, month).  A
    HyperLogLog sketch would shuffle less, but one register collision in a small
    month already exceeds a 5% error, so the count stays exact.
    """
    dated = normalize_news_dates(raw.select("ticker", "id", "published_utc")).where(
        F.col("published_utc").isNotNull() & F.col("id").isNotNull())
    keys = dated.select("ticker", F.trunc("date", "month").alias("month"), "id").distinct()
    return keys.groupBy("ticker", "month").agg(F.count(F.lit(1)).cast("double").alias("approx_articles"))


# Reference SQL (DuckDB) for the news operators.
PARSED_NEWS_CTE = r"""
parsed_news AS (
  SELECT *,
    CASE WHEN regexp_full_match(published_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(published_utc AS TIMESTAMPTZ) END AS published_ts
  FROM news_raw),
normalized_news AS (
  SELECT seq, ticker, id, published_ts AS published_utc, CAST(timezone('UTC', published_ts) AS DATE) AS date,
         coalesce(title, '') AS title, description, coalesce(article_url, '') AS article_url
  FROM parsed_news)"""

CLEAN_NEWS_CTE = PARSED_NEWS_CTE + """,
clean_news AS (
  SELECT * FROM normalized_news
  QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY seq) = 1)"""

NORMALIZE_NEWS_DATES_SQL = (f"WITH {PARSED_NEWS_CTE} SELECT seq, ticker, id, published_utc, date, title, article_url "
                            f"FROM normalized_news")

CLEAN_NEWS_WITHOUT_IDS_SQL = f"""WITH {PARSED_NEWS_CTE}, first_per_link AS (
  SELECT * FROM normalized_news QUALIFY row_number() OVER (PARTITION BY ticker, article_url ORDER BY seq) = 1)
SELECT seq, ticker, published_utc, date, title, description, article_url FROM first_per_link WHERE date IS NOT NULL"""

DEDUP_NEWS_SQL = """SELECT seq, ticker, id, published_utc, title FROM news_raw
QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY seq) = 1"""

CLEAN_NEWS_SQL = f"WITH {CLEAN_NEWS_CTE} SELECT * FROM clean_news WHERE date IS NOT NULL"

APPROX_ARTICLE_COUNTS_SQL = f"""WITH {PARSED_NEWS_CTE}
SELECT ticker, CAST(date_trunc('month', timezone('UTC', published_ts)) AS DATE) AS month,
       CAST(count(DISTINCT id) AS DOUBLE) AS approx_articles
FROM parsed_news WHERE published_ts IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2"""

NEWS_TEXT_SQL = (f"WITH {CLEAN_NEWS_CTE} SELECT seq, title || '. ' || coalesce(description, '') AS text "
                 f"FROM clean_news WHERE date IS NOT NULL")
