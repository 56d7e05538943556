"""Raw EUC-KR listing bytes decode in the JVM and yield the keywords of the decoded pages."""

import datetime as dt

from wordtide.plans import raw

BOARDS_SCHEMA = "source string, layout string, anchor_marker string"
RAW_SCHEMA = "listing_id long, source string, fetched_at timestamp, status int, content_type string, body binary"


def page(posts):
    """A made-up paired-layout listing page with (id, title) posts, newest first."""
    lines = ["<html><body>"]
    for pid, title in posts:
        lines += [f'<a href="/b/list?bo=stad04&idx={pid}&page=1">', f"<strong>{title}</strong>"]
    return "\n".join(lines + ["</body></html>"])


def test_raw_listing_keywords(spark):
    t0 = dt.datetime(2024, 5, 1, 9, 0, 0)
    first = page([(12, "야구 우승 소식"), (11, "오늘 경기")]).encode("euc-kr")
    second = page([(13, "새 감독"), (12, "야구 우승 소식 수정"), (10, "옛날 글")]).encode("euc-kr")
    # a line of bytes that are not EUC-KR, ahead of an intact post
    broken = b"<p>\xff\xfe</p>\n" + page([(14, "깨진 글")]).encode("euc-kr")
    rows = [(1, "stadiumx0004", t0, 200, "text/html", bytearray(first)),
            (2, "stadiumx0004", t0 + dt.timedelta(seconds=21), 200, "text/html", bytearray(second)),
            (3, "stadiumx0004", t0 + dt.timedelta(seconds=42), 500, "text/html", bytearray(broken)),
            (4, "stadiumx0004", t0 + dt.timedelta(seconds=63), 200, "text/html", bytearray(broken))]
    raws = spark.createDataFrame(rows, RAW_SCHEMA)
    boards = spark.createDataFrame([("stadiumx0004", "paired", "stad04&idx")], BOARDS_SCHEMA)
    got = sorted(tuple(r) for r in raw.raw_run(spark, raws, boards, [], ["오늘"])
                 .select("post_id", "word", "fetched_at").collect())
    assert got == sorted([
        (12, "야구", t0), (12, "우승", t0), (12, "소식", t0), (11, "경기", t0),
        (13, "새", t0 + dt.timedelta(seconds=21)), (13, "감독", t0 + dt.timedelta(seconds=21)),
        # any response code from 200 up counts as an answer, errors included
        (14, "깨진", t0 + dt.timedelta(seconds=42)), (14, "글", t0 + dt.timedelta(seconds=42)),
    ])
    decoded = {r.listing_id: r for r in raw.decode_listings(spark, raws).collect()}
    assert decoded[1].html == first.decode("euc-kr") and decoded[1].n_replaced == 0
    assert decoded[4].n_replaced >= 1
