"""Posts that were deleted from their board, and the documents that the index should drop with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.operators import listings as ls
from wordtide.operators.upsert import delete_keys
from wordtide.plans import forum
from wordtide.session import materialize
from wordtide.sources.tables import read_table


def deleted_posts(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Posts that vanished from a listing although an older one of its posts is still shown.

    What a board's complete pages show at one time is a listing.  Listings hold the
    newest posts, so a post that merely scrolled off takes all older ones with it.  A
    listing with an unreadable id proves nothing, as the id may be that of the post.
    Returns ``source``, ``post_id``, ``last_seen_at`` and ``missing_at``.
    """
    listing = ["source", "fetched_at"]
    whole = pages.where(F.col("status").between(200, 299) & F.col("html").contains("</html>"))
    entries = ls.page_entries(forum.attach_boards(whole, boards))
    pid = F.when(F.col("line_no").isNotNull() & F.col("title").isNotNull(), tx.post_id("id_text"))
    unreadable = F.col("id_line") & tx.post_id("id_text").isNull()
    # an inline board's line is both the id's and the title's; a paired anchor has no title
    lines = materialize(entries.select(*listing, pid.alias("post_id"), unreadable.alias("unreadable")).distinct(), "listed-posts")
    shown = lines.where("post_id IS NOT NULL").select(*listing, "post_id").distinct()
    spoilt = lines.where("unreadable").select(*listing, F.lit(True).alias("spoilt")).distinct()
    clean = F.when(F.col("spoilt").isNull(), F.col("fetched_at"))
    later = Window.partitionBy("source").orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    following = (whole.join(boards.select("source"), "source", "left_semi").select(*listing).distinct().join(spoilt, listing, "left")
                 .select(*listing, F.last(clean, ignorenulls=True).over(later).alias("missing_at")).where("missing_at IS NOT NULL"))
    last = shown.groupBy("source", "post_id").agg(F.max("fetched_at").alias("fetched_at")).join(following, listing)
    # the oldest post that the last listing and the clean one have in common
    both = (shown.join(last.select(*listing, "missing_at").distinct(), listing)
            .join(shown.select("source", F.col("fetched_at").alias("missing_at"), "post_id"), ["source", "missing_at", "post_id"])
            .groupBy(*listing).agg(F.min("post_id").alias("oldest")))
    return (last.join(both, listing).where(F.col("oldest") < F.col("post_id"))
            .select("source", "post_id", F.col("fetched_at").alias("last_seen_at"), "missing_at"))


def index_withdrawals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword documents of deleted posts."""
    gone = deleted_posts(read_table(spark, tables_dir, "page_snapshots"), read_table(spark, tables_dir, "boards"))
    return (forum.forum_keyword_documents_query(spark, tables_dir).join(gone, ["source", "post_id"])
            .select("doc_id", "source", "post_id", "word", "last_seen_at", "missing_at"))


def withdraw_documents(spark: SparkSession, tables_dir: str, index_path: str) -> int:
    """Delete these documents from the keyed index table at ``index_path``; returns how many it held."""
    return delete_keys(spark, index_path, index_withdrawals_query(spark, tables_dir), "doc_id")
