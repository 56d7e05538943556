"""Live jobs over several triggers, and keywords of all channels, on boards and posts made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from wordtide.plans import raw
from wordtide.sources import tables as tb
from wordtide.streaming import live

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
BOARDS = [("inn1", "inline", "pages", "", "UTF-8", None, T0), ("inn2", "inline", "relay", "", "UTF-8", None, T0), ("kor3", "paired", "raw", "", "EUC-KR", "b&idx", T0)]


def inline(post_id, title):
    return f'<td class="sbj"><a href="/v?id=x&amp;no={post_id}">{title}</a></td>'


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_trend_triggers_add_up(spark, tmp_path):
    for k, text in enumerate(["#a #b", "#a", "#c #a"]):
        spark.createDataFrame([(k, at(k), at(k), 1, "ko", "app", text)], tb.STATUSES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    statuses = spark.readStream.schema(tb.STATUSES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    run(live.start_popular_hashtags_live(spark, statuses, f"{tmp_path}/out", f"{tmp_path}/checkpoint", windows_s=(600, 2)))
    reports = spark.read.parquet(f"{tmp_path}/out/top")
    assert reports.select("epoch").distinct().count() == 3
    last = reports.where("epoch = 2 AND window_seconds = 600").orderBy("rank").collect()
    assert [(r.tag, r.n) for r in last] == [("#a", 3), ("#b", 1), ("#c", 1)]


def test_keywords_of_all_channels_by_hand(spark, tmp_path):
    korean = '<a href="/l?x=b&idx=3&p=1">\n<strong>야구 x</strong>\n'.encode("euc-kr")
    stored = {
        "boards": (BOARDS, tb.BOARDS), "noise_terms": ([(1, "!")], tb.NOISE_TERMS), "stop_words": ([("the",)], tb.STOP_WORDS),
        "page_snapshots": ([(1, "inn1", 0, at(0), 200, inline(5, "the cat!")), (2, "inn1", 1, at(20), 200, inline(5, "cat") + "\n" + inline(6, "dog"))], tb.PAGE_SNAPSHOTS),
        "relay_records": ([(1, at(4), f"inn2:::{inline(5, 'cat')}"), (2, at(4.5), f"inn2:::{inline(5, 'cat')}")], tb.RELAY_RECORDS),
        "raw_listings": ([(1, "kor3", at(9), 200, None, korean), (2, "kor3", at(9), 500, None, korean)], tb.RAW_LISTINGS),
    }
    for name, (rows, schema) in stored.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = raw.all_forum_keywords_query(spark, str(tmp_path)).withColumn("s", F.unix_seconds("first_seen_at") - F.unix_seconds(F.lit(T0))).collect()
    assert sorted((r.channel, r.source, r.post_id, r.word, r.s) for r in got) == [
        ("pages", "inn1", 5, "cat", 0), ("pages", "inn1", 6, "dog", 20), ("raw", "kor3", 3, "x", 9), ("raw", "kor3", 3, "야구", 9), ("relay", "inn2", 5, "cat", 3)]
