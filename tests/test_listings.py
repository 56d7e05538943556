"""Listing-page parsing against a line-by-line model of both layouts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from test_text import drop, java_get, post_id
from wordtide.operators import listings as ls

MARKER = "blea01&idx"

# Made-up listing lines for the test, in the shapes both layouts use.
PAIRED_POOL = [
    '<a href="/b/view?bo=blea01&idx={n}&page=1">',
    '<a href="/b/view?bo=blea01&idx={n}">',
    '<a href="/b/view?bo=blea01&idx=x{n}&page=1">',
    '<a href="/b/view?bo=blea01&idx={n} ">',
    '<strong>title {n} ㅋㅋ</strong>',
    '<strong>with:::cut {n}</strong>',
    '<strong>linked</strong> <a href="/x">',
    '<span>plain {n}</span>',
    '<a href="/b/view?bo=blea01&idx={n}"><strong>both</strong>',
    '',
]
INLINE_POOL = [
    '<td class="sbj"><a href="/bbs/view?id=snap00&amp;no={n}">post {n} 제목</a></td>',
    '<td class="sbj">[공지] <a href="/bbs/view?id=snap00&amp;no={n}">notice</a></td>',
    '<td class="sbj"><a href="/bbs/view?no={n}">no semicolon</a></td>',
    '<td class="sbj"><a href="/bbs/view?id=snap00&amp;no={n}">a>b</a></td>',
    '<td class="sbj">',
    '<td>other {n}</td>',
]


def model_paired(lines):
    out, pending = [], None
    key = MARKER.split("&")[-1] + "="
    for i, line in enumerate(lines):
        if MARKER in line:
            f1 = java_get(line, "&", 1)
            pending = post_id(None if f1 is None else f1.replace(key, ""))
            pending = ("id", pending)
        elif "<strong>" in line and "a href" not in line and pending is not None:
            if pending[1] is not None:
                title = (" " + line).split(":::")[0].replace("<strong>", "").replace("</strong>", "")
                out.append((pending[1], i, title))
            pending = None
    return out


def model_inline(lines):
    out = []
    for i, line in enumerate(lines):
        if 'td class="sbj"' in line and "[공지]" not in line:
            pid = post_id(drop(java_get(java_get(line, ">", 1), ";", 1), 3, 1))
            title = drop(java_get(line, ">", 2), 0, 3)
            if pid is not None and title is not None:
                out.append((pid, i, title))
    return out


def make_pages(seed, n_pages):
    rnd = random.Random(seed)
    pages, want = [], {}
    for p in range(n_pages):
        layout = "paired" if p % 2 else "inline"
        pool = PAIRED_POOL if layout == "paired" else INLINE_POOL
        lines = [rnd.choice(pool).format(n=rnd.randint(0, 50)) for _ in range(rnd.randint(0, 25))]
        pages.append((p, "b" + layout, 1, dt.datetime(2024, 1, 1), 200, "\n".join(lines), layout,
                      MARKER if layout == "paired" else None))
        want[p] = model_paired(lines) if layout == "paired" else model_inline(lines)
    return pages, want


SCHEMA = ("snapshot_id long, source string, batch_id long, fetched_at timestamp, status int, html string, "
          "layout string, anchor_marker string")


def test_post_records_match_model(spark):
    pages, want = make_pages(7, 120)
    df = spark.createDataFrame(pages, SCHEMA)
    got = {}
    for r in ls.post_records(ls.page_entries(df)).select("snapshot_id", "post_id", "line_no", "title").collect():
        got.setdefault(r.snapshot_id, []).append((r.post_id, r.line_no, r.title))
    for p, rows in want.items():
        assert sorted(got.get(p, [])) == sorted(rows), p


def test_relay_values_carry_paired_id_and_title_line(spark):
    lines = ['<a href="/b/view?bo=blea01&idx=42&page=1">', "<p>", "<strong>hello world</strong>",
             "<strong>second</strong>"]
    df = spark.createDataFrame([(1, "bleacher0001", 1, dt.datetime(2024, 1, 1), 200, "\n".join(lines),
                                 "paired", MARKER)], SCHEMA)
    got = [tuple(r) for r in ls.relay_values(ls.page_entries(df)).collect()]
    assert got == [(1, "bleacher0001", 2, "bleacher0001:::42::: <strong>hello world</strong>")]


def test_unusable_pages_give_nothing(spark):
    rows = [(1, "s", 1, dt.datetime(2024, 1, 1), 199, INLINE_POOL[0].format(n=5), "inline", None),
            (2, "s", 1, dt.datetime(2024, 1, 1), 500, None, "inline", None),
            (3, "s", 1, dt.datetime(2024, 1, 1), 404, INLINE_POOL[0].format(n=6), "inline", None)]
    got = ls.post_records(ls.page_entries(spark.createDataFrame(rows, SCHEMA))).select("snapshot_id", "post_id")
    assert [tuple(r) for r in got.collect()] == [(3, 6)]


def test_relay_routing_by_tag(spark):
    boards = spark.createDataFrame([("gearbbs0002", "inline"), ("bleacher0003", "paired"), ("ear0002", "inline")],
                                   "source string, layout string")
    # made-up relay records: one per layout, one carrying two tags, one with no known tag
    recs = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), 'gearbbs0002:::<td class="sbj"><a href="v?id=g&amp;no=9">hi</a></td>'),
        (2, dt.datetime(2024, 1, 1), "bleacher0003:::77::: <strong>yo</strong>"),
        (3, dt.datetime(2024, 1, 1), "bleacher0003:::78::: gearbbs0002:::x"),
        (4, dt.datetime(2024, 1, 1), "unknown0009:::1::: z"),
    ], "record_id long, received_at timestamp, value string")
    got = sorted((r.record_id, r.source, r.id_text, r.title) for r in ls.relay_entries(recs, boards).collect())
    assert got == [
        (1, "gearbbs0002", "9", "hi"),
        (2, "bleacher0003", "77", " yo"),
        (3, "bleacher0003", "78", " gearbbs0002"),
        (3, "gearbbs0002", None, None),
    ]
