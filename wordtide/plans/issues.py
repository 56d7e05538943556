"""What forum posts and the public feed have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.functions.time import hour_of
from wordtide.operators import hashtags as ht
from wordtide.operators import keywords as kw
from wordtide.plans.raw import all_forum_keywords_query
from wordtide.sources.tables import read_table


def shared_issues(keywords: DataFrame, occurrences: DataFrame, noise: Sequence[str]) -> DataFrame:
    """Words that posts and hashtags share within an hour, with the posts, boards and statuses using them.

    ``keywords`` has ``source``, ``post_id``, ``word`` and ``first_seen_at``.  Hashtags
    lose every ``#`` and the noise, as words of posts have.  Case doesn't count.

    Both sides are counted per hour and word before they are joined, so a word that
    everybody uses is one row on each side.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("word") != "") & ~F.col("word").contains(tx.REPLACEMENT))

    posts = (usable(keywords.select(hour_of("first_seen_at").alias("hour"), F.lower("word").alias("word"), "source", "post_id").distinct())
             .groupBy("hour", "word", "source").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("hour", "word").agg(F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_boards")))
    tags = (usable(occurrences.select(hour_of("created_at").alias("hour"), F.lower(tx.strip_terms(tx.hashtag_word("tag"), noise)).alias("word"), "status_id").distinct())
            .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n_statuses")))
    return posts.join(tags, ["hour", "word"]).select("hour", "word", "n_posts", "n_boards", "n_statuses")


def cross_channel_issues_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issues of each hour: words of new posts on any board that are also used as hashtags."""
    noise = kw.noise_list(read_table(spark, tables_dir, "noise_terms"))
    return shared_issues(all_forum_keywords_query(spark, tables_dir), ht.hashtag_occurrences(read_table(spark, tables_dir, "statuses")), noise)
