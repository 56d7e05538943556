"""Forum keywords from fetched listing pages, and the jobs built on them.

Plan of ``forum_keywords``:

1. scan ``page_snapshots`` (explicit schema) and broadcast-join the small
   ``boards`` table for each page's layout;
2. explode each page into lines once, keep subject, anchor and title lines,
   pair titles with their anchors by a window per page (a bounded group),
   and write the post records once to the checkpoint folder;
3. aggregate one maximum per (board, batch), run the mark window over that
   small table, and broadcast the marks back to the records (size checked);
4. keep records above the mark, explode their words, delete noise, drop
   stop words, and deduplicate on (source, post_id, word).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.functions.time import FORUM_TS_PATTERN, floor_to, hour_of, utc_date, utc_format
from wordtide.operators import gate as gt
from wordtide.operators import keywords as kw
from wordtide.operators import listings as ls
from wordtide.operators.upsert import upsert_twice
from wordtide.operators.windows import top_k, top_per_window, window_runs
from wordtide.session import materialize, scratch_path
from wordtide.sinks.documents import write_documents
from wordtide.sources.tables import BOARDS, PAGE_SNAPSHOTS, read_table

MAX_BROADCAST_BOARDS = 1_000_000
KEYWORD_COLUMNS = ["source", "batch_id", "post_id", "word"]


def attach_boards(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Pages of known boards with their ``layout`` and ``anchor_marker``.

    The boards table has one row per board; it is broadcast after a count.
    """
    b = boards.select("source", "layout", "anchor_marker")
    if b.count() <= MAX_BROADCAST_BOARDS:
        b = F.broadcast(b)
    return pages.join(b, "source", "inner")


def page_records(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Post records of usable pages: one row per title line that yields a post."""
    entries = ls.page_entries(attach_boards(pages, boards))
    return ls.post_records(entries).select(
        "snapshot_id", "source", "batch_id", "fetched_at", "line_no", "post_id", "title")


def batch_times(pages: DataFrame) -> DataFrame:
    """Earliest ``fetched_at`` per (source, batch_id): the time of a board batch."""
    return pages.groupBy("source", "batch_id").agg(F.min("fetched_at").alias("batch_at"))


@dataclass
class ForumRun:
    """Frames of one forum keyword run."""

    records: DataFrame     # post records with n_words, materialized
    marks: DataFrame       # per (source, batch_id): batch_max, mark_before, mark_after
    tokens: DataFrame      # passing word positions with cleaned word, before stop words
    keywords: DataFrame    # source, batch_id, post_id, word


def forum_run(pages: DataFrame, boards: DataFrame, noise: Sequence[str],
              stop_words: DataFrame | Sequence[str], start_marks: DataFrame | None = None,
              open_batches: DataFrame | None = None) -> ForumRun:
    """Run the forum keyword gate over page snapshots."""
    records = materialize(kw.with_word_count(page_records(pages, boards)))
    usable = ls.usable_pages(pages).join(boards.select("source"), "source", "left_semi")
    passing, marks = gt.gate(records, "batch_id", usable.select("source", "batch_id"), start_marks,
                             open_batches)
    tokens = kw.explode_words(passing.where(F.col("n_words") > 0), noise)
    kept = kw.drop_stop_words(tokens, stop_words)
    keywords = (kept.groupBy("source", "post_id", "word").agg(F.min("batch_id").alias("batch_id"))
                .select(*KEYWORD_COLUMNS))
    return ForumRun(records, marks, tokens, keywords)


def _inputs(spark: SparkSession, tables_dir: str):
    pages = read_table(spark, tables_dir, "page_snapshots")
    boards = read_table(spark, tables_dir, "boards")
    noise = kw.noise_list(read_table(spark, tables_dir, "noise_terms"))
    stop = read_table(spark, tables_dir, "stop_words")
    return pages, boards, noise, stop


def forum_run_from_dir(spark: SparkSession, tables_dir: str) -> ForumRun:
    pages, boards, noise, stop = _inputs(spark, tables_dir)
    return forum_run(pages, boards, noise, stop)


def board_marks(marks: DataFrame, boards: DataFrame) -> DataFrame:
    """Final mark and last batch per board (``0`` and null for a board with no batch)."""
    last = marks.groupBy("source").agg(F.max("mark_after").alias("mark"), F.max("batch_id").alias("last_batch_id"))
    return (boards.select("source").join(last, "source", "left")
            .select("source", F.coalesce("mark", F.lit(0)).cast("bigint").alias("mark"), "last_batch_id"))


def run_forum_keywords(spark: SparkSession, pages_path: str, boards_path: str, output_path: str,
                       noise: Sequence[str], stop_words: Sequence[str], marks_path: str | None = None,
                       start_marks_path: str | None = None) -> DataFrame:
    """Batch job: page snapshots to a keyword table and the per-board marks.

    Writes ``output_path/keywords`` (parquet) and the marks after the last
    batch to ``marks_path`` (default ``output_path/marks``), and beside them
    ``output_path/rejects``, what could not be used and why.  With
    ``start_marks_path`` the run goes on from the marks of an earlier one.
    """
    pages = spark.read.schema(PAGE_SNAPSHOTS).parquet(pages_path)
    boards = spark.read.schema(BOARDS).parquet(boards_path)
    start = spark.read.parquet(start_marks_path) if start_marks_path else None
    run = forum_run(pages, boards, noise, stop_words, start)
    run.keywords.write.mode("overwrite").parquet(f"{output_path}/keywords")
    pages_boards = boards.where(F.col("channel") == "pages") if "channel" in boards.columns else boards
    page_rejects(pages, boards).write.mode("overwrite").parquet(f"{output_path}/rejects")
    marks = board_marks(run.marks, pages_boards)
    if start is not None:
        marks = (marks.join(start.select("source", F.col("mark").alias("_start")), "source", "left")
                 .select("source", F.greatest("mark", "_start").alias("mark"), "last_batch_id"))
    marks.write.mode("overwrite").parquet(marks_path or f"{output_path}/marks")
    return spark.read.parquet(f"{output_path}/keywords")


# ---------------------------------------------------------------- queries

def page_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.page_lines(read_table(spark, tables_dir, "page_snapshots"))


def forum_post_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "page_snapshots")
    recs = page_records(pages, read_table(spark, tables_dir, "boards"))
    return recs.select("snapshot_id", "source", "batch_id", "line_no", "post_id", "title")


def page_relay_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "page_snapshots")
    entries = ls.page_entries(attach_boards(pages, read_table(spark, tables_dir, "boards")))
    return ls.relay_values(entries)


def forum_posts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "page_snapshots")
    recs = page_records(pages, read_table(spark, tables_dir, "boards"))
    first = F.min_by("title", F.struct("fetched_at", "snapshot_id", "line_no"))
    return recs.groupBy("source", "post_id").agg(
        first.alias("title"), F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"), F.count_distinct("snapshot_id").alias("n_snapshots"))


def forum_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forum_run_from_dir(spark, tables_dir).keywords


def keyword_documents(spark: SparkSession, keywords: DataFrame, time_col: str) -> DataFrame:
    """Index documents for keyword rows: stable id ``source|post_id|word`` and a JSON body."""
    body = F.to_json(F.struct(utc_format(time_col, FORUM_TS_PATTERN).alias("@timestamp"),
                              F.col("word").alias("word"), F.col("post_id").cast("string").alias("number")))
    doc_id = F.concat_ws("|", "source", F.col("post_id").cast("string"), "word")
    return keywords.select(doc_id.alias("doc_id"), "source", "post_id", "word", body.alias("body"),
                           *[c for c in keywords.columns if c in ("batch_id", "batch_start")])


def timed_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = forum_run_from_dir(spark, tables_dir)
    times = batch_times(read_table(spark, tables_dir, "page_snapshots"))
    return run.keywords.join(times, ["source", "batch_id"], "inner")


def forum_keyword_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = keyword_documents(spark, timed_keywords(spark, tables_dir), "batch_at")
    return docs.select("doc_id", "source", "post_id", "word", "body")


def write_forum_documents(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Deliver forum keyword documents as JSON lines (overwrite: one per id)."""
    docs = forum_keyword_documents_query(spark, tables_dir)
    write_documents(docs, output_path)
    return docs


def keyword_index_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = keyword_documents(spark, timed_keywords(spark, tables_dir), "batch_at")
    return upsert_twice(spark, docs, scratch_path(spark, "keyword-index"), "doc_id", "batch_id",
                        "first_batch_id", ["source", "post_id", "word", "body"])


def gate_marks_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = forum_run_from_dir(spark, tables_dir)
    passed = (run.records.where(F.col("n_words") > 0).join(run.marks, ["source", "batch_id"])
              .where(F.col("post_id") > F.col("mark_before"))
              .groupBy("source", "batch_id").agg(F.count_distinct("post_id").alias("n_passed")))
    return (run.marks.join(passed, ["source", "batch_id"], "left")
            .select("source", "batch_id", "mark_before", "batch_max", "mark_after",
                    F.coalesce("n_passed", F.lit(0)).alias("n_passed")))


def late_posts(run: ForumRun) -> DataFrame:
    """Posts that the gate drops for good: an id as high was shown before they first had words."""
    first = (run.records.where(F.col("n_words") > 0).groupBy("source", "post_id")
             .agg(F.min("batch_id").alias("first_batch_id")))
    marks = run.marks.select("source", F.col("batch_id").alias("first_batch_id"), F.col("mark_before").alias("mark"))
    return (first.join(marks, ["source", "first_batch_id"])
            .where(F.col("post_id") <= F.col("mark"))
            .select("source", "post_id", "first_batch_id", "mark", (F.col("mark") - F.col("post_id")).alias("gap")))


def late_posts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_posts(forum_run_from_dir(spark, tables_dir))


def missed_keywords(run: ForumRun, noise: Sequence[str], stop_words: DataFrame | Sequence[str]) -> DataFrame:
    """Keywords of the posts that the gate drops, as of the first batch in which each has words."""
    late = late_posts(run).select("source", "post_id", F.col("first_batch_id").alias("batch_id"))
    titles = run.records.where(F.col("n_words") > 0).join(late, ["source", "post_id", "batch_id"], "left_semi")
    return kw.drop_stop_words(kw.explode_words(titles, noise), stop_words).select(*KEYWORD_COLUMNS).distinct()


def keyword_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that the index lacks, because their posts showed up after newer ones."""
    pages, boards, noise, stop = _inputs(spark, tables_dir)
    return missed_keywords(forum_run(pages, boards, noise, stop), noise, stop)


def write_backfill_documents(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Deliver the documents of missed keywords as JSON lines (overwrite: one per id)."""
    times = batch_times(read_table(spark, tables_dir, "page_snapshots"))
    docs = keyword_documents(spark, keyword_backfill_query(spark, tables_dir).join(times, ["source", "batch_id"]), "batch_at")
    write_documents(docs, output_path)
    return docs


def title_edits(records: DataFrame) -> DataFrame:
    """Sightings whose title differs from the post's previous sighting.

    ``records`` are post records (``source, post_id, fetched_at,
    snapshot_id, line_no, title``).  A post can stay on a listing for a long
    time, so its sightings are compared per day: ``lag`` runs within (post,
    day), and the first sighting of a day is compared with the last title of
    the post's previous day, which a window over one row per (post, day)
    provides.
    """
    recs = records.withColumn("_d", floor_to("fetched_at", 86_400))
    order = ["fetched_at", "snapshot_id", "line_no"]
    in_day = recs.withColumn("old_title", F.lag("title").over(
        Window.partitionBy("source", "post_id", "_d").orderBy(*order)))
    days = (recs.groupBy("source", "post_id", "_d")
            .agg(F.max_by("title", F.struct(*order)).alias("_last"))
            .withColumn("_prev_day_title", F.lag("_last").over(Window.partitionBy("source", "post_id").orderBy("_d")))
            .select("source", "post_id", "_d", "_prev_day_title"))
    prev = (in_day.join(days, ["source", "post_id", "_d"], "left")
            .withColumn("old_title", F.coalesce("old_title", "_prev_day_title")))
    return (prev.where(F.col("old_title").isNotNull() & (F.col("old_title") != F.col("title")))
            .select("source", "post_id", F.col("fetched_at").alias("changed_at"), "old_title",
                    F.col("title").alias("new_title")))


def post_title_edits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "page_snapshots")
    return title_edits(page_records(pages, read_table(spark, tables_dir, "boards")))


def forum_keyword_marks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = forum_run_from_dir(spark, tables_dir)
    boards = read_table(spark, tables_dir, "boards").where(F.col("channel") == "pages")
    return board_marks(run.marks, boards)


def keyword_running_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    kws = forum_run_from_dir(spark, tables_dir).keywords
    per = kws.groupBy("source", "word", "batch_id").agg(F.count(F.lit(1)).alias("batch_count"))
    w = Window.partitionBy("source", "word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total", F.sum("batch_count").over(w))


def hourly_top_keywords_query(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    kws = timed_keywords(spark, tables_dir)
    per = kws.groupBy("source", hour_of("batch_at").alias("hour"), "word").agg(F.count(F.lit(1)).alias("n_posts"))
    return (top_k(per, ["source", "hour"], [F.col("n_posts").desc(), F.col("word").asc()], k)
            .select("source", "hour", "rank", "word", "n_posts"))


def keyword_first_seen_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    kws = timed_keywords(spark, tables_dir)
    first = F.min_by(F.struct("batch_at", "post_id"), F.struct("batch_at", "post_id"))
    return (kws.groupBy("source", "word")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_posts"))
            .select("source", "word", F.col("f.batch_at").alias("first_seen_at"),
                    F.col("f.post_id").alias("first_post_id"), "n_posts"))


def page_fetch_health_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "page_snapshots")
    ok = F.col("status").between(200, 299)
    health = pages.groupBy("source", hour_of("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("status").isNull() | F.col("html").isNull(), 1)).alias("n_failed"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("n_error"),
        F.count(F.when(ok & F.col("html").isNotNull() & ~F.col("html").contains("</html>"), 1)).alias("n_truncated"))
    recs = page_records(pages, read_table(spark, tables_dir, "boards"))
    posts = recs.groupBy("source", hour_of("fetched_at").alias("hour")).agg(F.count(F.lit(1)).alias("n_posts"))
    return (health.join(posts, ["source", "hour"], "left")
            .withColumn("n_posts", F.coalesce("n_posts", F.lit(0)).cast("bigint")))


def top_keywords_sliding_query(spark: SparkSession, tables_dir: str, length_s: int = 3600,
                               slide_s: int = 600, k: int = 10) -> DataFrame:
    kws = timed_keywords(spark, tables_dir)
    panes = kws.groupBy(floor_to("batch_at", slide_s).alias("pane_start"), "word").agg(
        F.count(F.lit(1)).alias("n_posts"))
    runs = window_runs(panes, length_s, slide_s, ["word"], ["n_posts"])
    return (top_per_window(runs, length_s, slide_s, [F.col("n_posts").desc(), F.col("word").asc()], k)
            .select("window_start", "window_end", "rank", "word", "n_posts"))


def post_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, boards, noise, stop = _inputs(spark, tables_dir)
    run = forum_run(pages, boards, noise, stop)
    kept = kw.drop_stop_words(run.tokens, stop)
    firsts = kept.groupBy("source", "post_id", "word").agg(F.min("pos").alias("pos"), F.min("batch_id").alias("batch_id"))
    words = (firsts.groupBy("source", "post_id")
             .agg(F.min("batch_id").alias("batch_id"),
                  F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w"))
             .select("source", "post_id", "batch_id", F.transform("w", lambda s: s["word"]).alias("words")))
    title = (run.tokens.groupBy("source", "post_id")
             .agg(F.min_by("title", F.struct("snapshot_id", "line_no")).alias("title")))
    return words.join(title, ["source", "post_id"]).select("source", "post_id", "batch_id", "title", "words")


def keyword_distinct_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    kws = timed_keywords(spark, tables_dir)
    return (kws.groupBy("source", hour_of("batch_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("word", 14)).alias("n_words_approx")))


def page_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_rejects(read_table(spark, tables_dir, "page_snapshots"), read_table(spark, tables_dir, "boards"))


def page_rejects(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Pages and anchors that yield no post, with a reason."""
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    no_response = pages.where(F.col("status").isNull() | F.col("html").isNull()).select(
        "snapshot_id", "source", null_int.alias("line_no"), F.lit("no_response").alias("reason"), null_str.alias("detail"))
    bad_status = pages.where(F.col("status") < 200).select(
        "snapshot_id", "source", null_int.alias("line_no"), F.lit("bad_status").alias("reason"), null_str.alias("detail"))
    unknown = pages.join(boards.select("source"), "source", "left_anti").select(
        "snapshot_id", "source", null_int.alias("line_no"), F.lit("unknown_board").alias("reason"), null_str.alias("detail"))
    entries = ls.page_entries(attach_boards(pages, boards))
    bad_id = entries.where(F.col("id_line") & ~tx.is_id_text(F.coalesce("id_text", F.lit("")))).select(
        "snapshot_id", "source", F.col("id_line_no").alias("line_no"), F.lit("bad_id").alias("reason"),
        F.coalesce("id_text", F.lit("")).alias("detail"))
    return no_response.unionByName(bad_status).unionByName(unknown).unionByName(bad_id)


def run_page_extraction(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write post records and, beside them, the rejects with their reasons."""
    forum_post_records_query(spark, tables_dir).write.mode("overwrite").parquet(f"{output_path}/records")
    page_quarantine_query(spark, tables_dir).write.mode("overwrite").parquet(f"{output_path}/rejects")


def keyword_cooccurrence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new posts use each pair of keywords, per board and UTC day.

    Pairs are made within a post's own words, so their number is bounded by the
    length of its title.
    """
    words = (timed_keywords(spark, tables_dir).groupBy("source", "post_id")
             .agg(F.min("batch_at").alias("at"), F.array_sort(F.collect_set("word")).alias("words")))
    return (words.select("source", "post_id", utc_date("at").alias("day"), "words", F.posexplode("words").alias("i", "word_a"))
            .select("source", "day", "word_a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("word_b"))
            .groupBy("source", "day", "word_a", "word_b").agg(F.count(F.lit(1)).alias("n_posts")))


def board_poll_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive successful poll cycles of a board with missed ones between them.

    ``n_shared`` counts the posts that both cycles list; 0 means that posts may
    have left the listing page unseen.
    """
    pages = read_table(spark, tables_dir, "page_snapshots")
    boards = read_table(spark, tables_dir, "boards")
    good = pages.where(F.col("status").between(200, 299) & F.col("html").contains("</html>"))
    cycles = (good.join(boards.select("source"), "source", "left_semi").groupBy("source", "batch_id")
              .agg(F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")))
    following = Window.partitionBy("source").orderBy("batch_id")
    gaps = materialize(cycles.select("source", F.col("batch_id").alias("from_batch_id"), F.lead("batch_id").over(following).alias("to_batch_id"),
                                     F.col("last_at").alias("from_at"), F.lead("first_at").over(following).alias("to_at"))
                       .where(F.col("to_batch_id") - F.col("from_batch_id") > 1))
    # each side of a gap names the cycle whose posts are wanted
    sides = gaps.select("source", "from_batch_id", F.explode(F.array("from_batch_id", "to_batch_id")).alias("batch_id"))
    posts = page_records(good.join(sides.select("source", "batch_id").distinct(), ["source", "batch_id"], "left_semi"), boards)
    shared = (posts.select("source", "batch_id", "post_id").distinct().join(sides, ["source", "batch_id"])
              .groupBy("source", "from_batch_id", "post_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
              .groupBy("source", "from_batch_id").agg(F.count(F.lit(1)).alias("n_shared")))
    return (gaps.join(shared, ["source", "from_batch_id"], "left")
            .select("source", "from_batch_id", "to_batch_id", (F.col("to_batch_id") - F.col("from_batch_id") - 1).alias("n_missed"),
                    "from_at", "to_at", F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared")))


def list_impact(posts: DataFrame, noise_terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """In how many posts each noise term and each stop word takes effect: ``list``, ``entry``, ``n_posts``.

    ``posts`` has ``source``, ``post_id`` and ``title``; a post may have several titles.
    Each word is cleaned term by term, and remembers the terms that deleted something
    from it.  Entries that never act count 0.
    """
    start = F.struct(F.col("word"), F.array().cast("array<string>").alias("acted"))
    fold = F.aggregate(F.array(*map(F.lit, kw.noise_list(noise_terms))).cast("array<string>"), start, lambda so_far, term: F.struct(
        F.replace(so_far["word"], term, F.lit("")).alias("word"),
        F.when(so_far["word"].contains(term), F.array_append(so_far["acted"], term)).otherwise(so_far["acted"]).alias("acted")))
    words = (posts.select("source", "post_id", F.explode(F.array_distinct(tx.split_words("title"))).alias("word"))
             .select("source", "post_id", fold.alias("f")))
    effects = words.select("source", "post_id", F.explode(F.array_append(
        F.transform("f.acted", lambda term: F.struct(F.lit("noise").alias("list"), term.alias("entry"))),
        F.struct(F.lit("stop").alias("list"), F.col("f.word").alias("entry")))).alias("e")).select("source", "post_id", "e.*")
    entries = (noise_terms.select(F.lit("noise").alias("list"), F.col("term").alias("entry"))
               .unionByName(stop_words.select(F.lit("stop").alias("list"), F.col("word").alias("entry"))).distinct())
    acted = (effects.join(F.broadcast(entries), ["list", "entry"], "left_semi").distinct()
             .groupBy("list", "entry").agg(F.count(F.lit(1)).alias("n_posts")))
    return entries.join(acted, ["list", "entry"], "left").select("list", "entry", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))


def word_list_impact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find dead entries in the noise and stop lists: how many new posts of the listing pages each one changes."""
    run = forum_run_from_dir(spark, tables_dir)
    new = gt.join_marks(run.records, run.marks, "batch_id").where((F.col("post_id") > F.col("mark_before")) & (F.col("n_words") > 0))
    return list_impact(new, read_table(spark, tables_dir, "noise_terms"), read_table(spark, tables_dir, "stop_words"))
