"""What the text of reviews holds: markup, emoji and the words that go with low ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftmart.operators.insights import ALERT_BELOW
from giftmart.operators.reviews import review_millis, utc_date_of_millis

# '<' or '</', a letter, then anything up to the next '>'.
TAG = r"</?[A-Za-z][^<>]*>"
# The star, then symbols and dingbats, then the pictograph blocks.
EMOJI = r"[\x{2B50}\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}]"


def review_text_quality(reviews: DataFrame, short_below: int = 20) -> DataFrame:
    """Per month of review time: share of texts with markup, with emoji, very short, or any of these.

    Null texts drop out; reviews without a time are a group of their own.
    """
    text = F.col("text")
    flags = (reviews.where(text.isNotNull())
             .select(F.date_format(utc_date_of_millis(review_millis()), "yyyy-MM").alias("month"),
                     text.rlike(TAG).alias("markup"), text.rlike(EMOJI).alias("emoji"),
                     (F.char_length(F.trim(text, F.lit(" \t\r\n"))) < short_below).alias("short"))
             .withColumn("flagged", F.col("markup") | F.col("emoji") | F.col("short")))
    share = [F.avg(F.col(flag).cast("int")).alias(f"{flag}_share") for flag in ("markup", "emoji", "short", "flagged")]
    return flags.groupBy("month").agg(F.count(F.lit(1)).alias("n_reviews"), *share)


def low_rating_words(reviews: DataFrame, low_below: float = ALERT_BELOW, min_reviews: int = 5) -> DataFrame:
    """Words by how much more often than average their reviews are low-rated, strongest first.

    A word is a run of letters, in lower case; markup is no text. A review counts once for
    each of its words. ``lift`` is null when no review is low.
    """
    rated = (reviews.where(F.col("text").isNotNull() & F.col("rating").isNotNull())
             .select("text", (F.col("rating") < low_below).cast("int").alias("low")))
    words = F.regexp_extract_all(F.regexp_replace("text", TAG, " "), F.lit(r"(\p{L}+)"))
    per_word = (rated.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"), "low")
                .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("low").alias("n_low"))
                .where(F.col("n_reviews") >= min_reviews))
    usual_share = rated.agg(F.avg("low")).scalar()
    return (per_word.withColumn("low_share", F.col("n_low") / F.col("n_reviews"))
            .withColumn("lift", F.try_divide("low_share", usual_share))
            .orderBy(F.desc("lift")))


# Reference SQL (DuckDB) for both.
REVIEW_TEXT_QUALITY_SQL = r"""
SELECT month, count(*) AS n_reviews, avg(CAST(markup AS INT)) AS markup_share, avg(CAST(emoji AS INT)) AS emoji_share,
       avg(CAST(short AS INT)) AS short_share, avg(CAST(markup OR emoji OR short AS INT)) AS flagged_share
FROM (
  SELECT strftime(epoch_ms(CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END), '%Y-%m') AS month,
         regexp_matches(text, '</?[A-Za-z][^<>]*>') AS markup,
         regexp_matches(text, '[\x{2B50}\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}]') AS emoji,
         length(regexp_replace(text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) < 20 AS short
  FROM (SELECT json_extract_string(line, '$.text') AS text,
               TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT) AS ts
        FROM review_feed WHERE json_valid(line)) AS parsed
  WHERE text IS NOT NULL
) AS flags GROUP BY month
"""

LOW_RATING_WORDS_SQL = r"""
WITH rated AS (
  SELECT row_number() OVER () AS id, text, rating < 3.5 AS low FROM product_reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
), words AS (
  SELECT DISTINCT id, low,
         lower(unnest(regexp_extract_all(regexp_replace(text, '</?[A-Za-z][^<>]*>', ' ', 'g'), '\p{L}+'))) AS word
  FROM rated
)
SELECT word, count(*) AS n_reviews, count(*) FILTER (low) AS n_low, count(*) FILTER (low) / count(*) AS low_share,
       count(*) FILTER (low) / count(*) / NULLIF((SELECT avg(CAST(low AS INT)) FROM rated), 0) AS lift
FROM words GROUP BY word HAVING count(*) >= 5 ORDER BY lift DESC
"""
