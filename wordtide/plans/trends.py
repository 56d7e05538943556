"""Hashtag trends: sliding-window counts, top-k rankings and printable reports.

Each ``*_query(spark, tables_dir)`` function reads the landed tables under
``tables_dir`` and returns a DataFrame; the DataFrame-level functions beside
them are what batch and streaming jobs share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import hashtag_word
from wordtide.functions.time import bucket_index, floor_to, hour_of
from wordtide.operators import hashtags as ht
from wordtide.operators.windows import WINDOW_BLOCK, blocked_windows, each_window, sliding_counts, top_k, top_per_window, window_runs, window_totals
from wordtide.sources.tables import STATUSES, read_table

SLIDE_S = 2
TOP_K = 10
WINDOWS_S = (60, 10)


def window_tag_counts(occurrences: DataFrame, length_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    """``(window_block, window_start, window_end, tag, n)`` for every window holding the tag."""
    panes = ht.occurrence_counts_by_pane(occurrences, slide_s)
    return sliding_counts(panes, length_s, slide_s, ["tag"])


def _tag_runs(occurrences: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    return window_runs(ht.occurrence_counts_by_pane(occurrences, slide_s), length_s, slide_s, ["tag"])


def _top_tags(runs: DataFrame, length_s: int, slide_s: int, k: int) -> DataFrame:
    return top_per_window(runs, length_s, slide_s, [F.col("n").desc(), F.col("tag").asc()], k)


def popular_hashtags(occurrences: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                     k: int = TOP_K) -> DataFrame:
    """Top ``k`` tags per sliding window by count, ties by tag (code point order)."""
    ranked = _top_tags(_tag_runs(occurrences, length_s, slide_s), length_s, slide_s, k)
    return ranked.select("window_start", "window_end", "rank", "tag", "n")


def window_distinct_tags(occurrences: DataFrame, length_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    """Distinct tags, occurrences and statuses with a tag, per sliding window.

    A status lies in exactly one pane, so per-window status counts are sums of
    per-pane distinct counts; no status id is copied into 30 windows.
    """
    totals = window_totals(_tag_runs(occurrences, length_s, slide_s), length_s, slide_s)
    panes = (occurrences.groupBy(ht.arrival_batch("created_at", slide_s).alias("pane_start"))
             .agg(F.count_distinct("status_id").alias("n")))
    statuses = sliding_counts(panes, length_s, slide_s, []).select("window_start", F.col("n").alias("n_statuses"))
    return (totals.select("window_start", F.col("n_keys").alias("n_tags"), F.col("n").alias("n_occurrences"))
            .join(statuses, "window_start", "left"))


def ranked_windows(runs: DataFrame, length_s: int, slide_s: int, k: int = TOP_K) -> DataFrame:
    """Top ``k`` tags of each window of the runs, with ``n_tags``, the number of its distinct tags."""
    tags = window_totals(runs, length_s, slide_s).select("window_start", F.col("n_keys").alias("n_tags"))
    return _top_tags(runs, length_s, slide_s, k).join(tags, "window_start")


def trend_report_lines(occurrences: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                       k: int = TOP_K) -> DataFrame:
    """Report lines per window: a header with the distinct-tag total, then the top k.

    The rank-1 row of each window also yields the header line.
    """
    ranked = ranked_windows(_tag_runs(occurrences, length_s, slide_s), length_s, slide_s, k)
    header = F.struct(F.lit(0).alias("line_no"),
                      F.format_string(f"Popular topics in last {length_s} seconds (%d total):",
                                      F.col("n_tags")).alias("line"))
    body = F.struct(F.col("rank").cast("int").alias("line_no"),
                    F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line"))
    lines = F.when(F.col("rank") == 1, F.array(header, body)).otherwise(F.array(body))
    return (ranked.select("window_end", F.explode(lines).alias("l"))
            .select(F.lit(length_s).alias("window_seconds"), "window_end", "l.line_no", "l.line"))


def run_popular_hashtags(spark: SparkSession, statuses_path: str, output_path: str, windows_s: Sequence[int] = WINDOWS_S,
                         slide_s: int = SLIDE_S, k: int = TOP_K, terms: Sequence[str] = ()) -> DataFrame:
    """Batch job: rank the tags of stored statuses in sliding windows of each length, and write the ranks as a table.

    With ``terms`` (lower case, without ``#``) only statuses that mention one of them count.
    """
    occurrences = ht.hashtag_occurrences(ht.tracked_rows(spark.read.schema(STATUSES).parquet(statuses_path), terms))
    for i, length in enumerate(windows_s):
        (popular_hashtags(occurrences, length, slide_s, k).withColumn("window_seconds", F.lit(length))
         .write.mode("append" if i else "overwrite").parquet(output_path))
    return spark.read.parquet(output_path)


def _occurrences(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return ht.hashtag_occurrences(read_table(spark, tables_dir, "statuses"), extra)


def _tracked_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    statuses = read_table(spark, tables_dir, "statuses")
    terms = ht.active_terms(read_table(spark, tables_dir, "watch_terms"))
    return ht.hashtag_occurrences(ht.tracked_rows(statuses, terms))


def hashtag_occurrences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _occurrences(spark, tables_dir).select("status_id", "pos", "created_at", "tag")


def popular_hashtags_60s_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_hashtags(_occurrences(spark, tables_dir), 60)


def popular_hashtags_10s_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_hashtags(_occurrences(spark, tables_dir), 10)


def tracked_popular_hashtags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_hashtags(_tracked_occurrences(spark, tables_dir), 60)


def window_tag_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _occurrences(spark, tables_dir)
    parts = [window_tag_counts(occ, s).select(F.lit(s).alias("window_seconds"), "window_start",
                                              "window_end", "tag", "n") for s in WINDOWS_S]
    return parts[0].unionByName(parts[1])


def window_distinct_tags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _occurrences(spark, tables_dir)
    parts = [window_distinct_tags(occ, s).select(F.lit(s).alias("window_seconds"), "window_start",
                                                 "n_tags", "n_occurrences", "n_statuses")
             for s in WINDOWS_S]
    return parts[0].unionByName(parts[1])


def trend_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _occurrences(spark, tables_dir)
    return trend_report_lines(occ, 60).unionByName(trend_report_lines(occ, 10))


def write_trend_report(report: DataFrame, path: str) -> None:
    """Write report lines as text files, one folder per window length, in order."""
    (report.orderBy("window_seconds", "window_end", "line_no")
     .select(F.concat_ws("\t", F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"), "line").alias("value"))
     .write.mode("overwrite").text(path))


def hashtag_bursts(occurrences: DataFrame, first_at: Column, window_s: int = 10, slide_s: int = SLIDE_S, before_s: int = 3600,
                   factor: float = 5, least: int = 5) -> DataFrame:
    """Tags whose count in a window is at least ``factor`` times their average over the time before it.

    The average is that of ``before_s`` seconds, per window length.  Windows that start
    less than ``before_s`` after ``first_at`` are left out, and so are counts below
    ``least``.

    Occurrences are counted per slide first.  The time before a window is a range frame
    over these counts.  A tag's counts are dealt out by spans of ``before_s``, each with
    the one before it, so that a tag in constant use is spread over many tasks.
    """
    panes = (occurrences.groupBy(floor_to("created_at", slide_s).alias("pane_start"), "tag")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("status_id").alias("n_statuses")))
    jumps = each_window(window_runs(panes, window_s, slide_s, ["tag"], ["n", "n_statuses"]).where(F.col("n") >= least), window_s, slide_s)
    second = lambda c: F.unix_seconds(c)
    span = F.floor(F.col("at") / before_s)
    counted = panes.select("tag", second("pane_start").alias("at"), F.col("n").alias("before")).select("*", F.explode(F.array(span, span + 1)).alias("span"))
    asked = jumps.select("tag", second("window_start").alias("at"), "window_start", "n", "n_statuses").withColumn("span", span)
    earlier = Window.partitionBy("tag", "span").orderBy("at").rangeBetween(-before_s, -1)
    return (counted.unionByName(asked, allowMissingColumns=True)
            .withColumn("before", F.coalesce(F.sum("before").over(earlier), F.lit(0)))
            .where(F.col("window_start").isNotNull() & (F.col("n") * before_s >= F.col("before") * window_s * factor))
            .where(F.unix_micros("window_start") - before_s * 1_000_000 >= F.unix_micros(first_at))
            .select("window_start", "tag", "n", "n_statuses", (F.col("before") * window_s / before_s).cast("double").alias("hour_avg")))


def hashtag_burst_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sudden trends: tags used in 10 seconds at least 5 times as often as in the hour before."""
    first = read_table(spark, tables_dir, "statuses").agg(F.min("created_at")).first()[0]
    return hashtag_bursts(_occurrences(spark, tables_dir), F.lit(first).cast("timestamp"))


def trend_episodes(ranked: DataFrame, slide_s: int = SLIDE_S) -> DataFrame:
    """Unbroken runs of windows in which a tag is ranked, from the rows of ``popular_hashtags``.

    Consecutive windows of a tag have the same distance between their number in time and
    their number among the tag's windows, so that distance names the run.
    """
    nth = F.row_number().over(Window.partitionBy("tag").orderBy("window_start"))
    runs = ranked.withColumn("run", bucket_index("window_start", slide_s) - nth)
    return (runs.groupBy("tag", "run")
            .agg(F.min("window_start").alias("entered_at"), F.max("window_end").alias("left_at"), F.count(F.lit(1)).alias("n_windows"),
                 F.min("rank").alias("best_rank"), F.max("n").alias("peak_n"), F.min(F.struct(-F.col("n"), "window_start")).alias("_peak"))
            .select("tag", "entered_at", "left_at", "n_windows", "best_rank", "peak_n", F.col("_peak.window_start").alias("peak_at")))


def trend_episodes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each hashtag stayed in the top 10 of a minute, and when it was most used."""
    return trend_episodes(popular_hashtags(_occurrences(spark, tables_dir), 60))


def hourly_hashtag_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _occurrences(spark, tables_dir, ["author_id"])
    return (occ.groupBy(hour_of("created_at").alias("hour"), hashtag_word("tag").alias("word"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("status_id").alias("n_statuses"),
                 F.count_distinct("author_id").alias("n_authors")))


def author_tag_share_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    occ = _occurrences(spark, tables_dir, ["author_id"])
    per_author = occ.groupBy(hour_of("created_at").alias("hour"), "author_id").agg(
        F.count(F.lit(1)).alias("n"))
    totals = per_author.groupBy("hour").agg(F.sum("n").alias("total"))
    ranked = top_k(per_author, ["hour"], [F.col("n").desc(), F.col("author_id").asc()], k)
    return (ranked.join(totals, "hour")
            .select("hour", "rank", "author_id", "n", (F.col("n") / F.col("total")).alias("share")))


def hashtag_running_counts_query(spark: SparkSession, tables_dir: str, batch_s: int = 10) -> DataFrame:
    occ = _occurrences(spark, tables_dir)
    per_batch = occ.groupBy("tag", ht.arrival_batch("received_at", batch_s).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("batch_count"))
    w = Window.partitionBy("tag").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("total", F.sum("batch_count").over(w))


# ------------------------------------------------------- approximate variants

HLL_LG_K = 14
# Tags that an hourly frequent-item sketch keeps count of.
TRACKED_TAGS = 10_000


def window_distinct_tags_approx(statuses: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                                lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct tags per sliding window from mergeable per-pane sketches.

    Distinct counts ignore redelivered copies, so no deduplication shuffle is
    needed: one HLL sketch per pane is built map-side, and each window merges
    the sketches of its panes.  With ``lg_k=14`` the relative standard error
    is about 0.8%; small sets are counted exactly.
    """
    occ = ht.raw_occurrences(statuses)
    panes = occ.groupBy(ht.arrival_batch("created_at", slide_s).alias("pane_start")).agg(
        F.hll_sketch_agg("tag", lg_k).alias("sk"))
    return (blocked_windows(panes, length_s, slide_s)
            .groupBy(WINDOW_BLOCK, "window_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("n_tags_approx")))


def window_distinct_tags_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    statuses = read_table(spark, tables_dir, "statuses")
    parts = [window_distinct_tags_approx(statuses, s).select(
        F.lit(s).alias("window_seconds"), "window_start", "n_tags_approx") for s in WINDOWS_S]
    return parts[0].unionByName(parts[1])


def hourly_top_hashtags_approx_query(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                                     tracked: int = TRACKED_TAGS) -> DataFrame:
    """Top tags per hour from frequent-item sketches.

    Each task keeps one sketch of at most ``tracked`` tags per hour, so the
    shuffle does not grow with the number of tags.  A count is off by at most
    about 3.5 / ``tracked`` of the hour's occurrences.
    """
    occ = _occurrences(spark, tables_dir)
    top = F.expr(f"approx_top_k(tag, {int(k)}, {int(tracked)})")
    ranked = F.array_sort(F.transform(top, lambda t: F.struct((-t["count"]).alias("minus"), t["item"].alias("tag"))))
    return (occ.groupBy(hour_of("created_at").alias("hour")).agg(ranked.alias("top"))
            .select("hour", F.posexplode("top").alias("pos", "t"))
            .select("hour", (F.col("pos") + 1).alias("rank"), "t.tag", (-F.col("t.minus")).alias("n_approx")))


def hashtag_author_reach_approx_query(spark: SparkSession, tables_dir: str, min_n: int = 20,
                                      lg_k: int = HLL_LG_K) -> DataFrame:
    occ = _occurrences(spark, tables_dir, ["author_id"])
    return (occ.groupBy(hour_of("created_at").alias("hour"), "tag")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("n_authors_approx"))
            .where(F.col("n") >= min_n))
