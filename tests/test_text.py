"""Text functions against small Python models of Java's string handling."""

import random

import pytest
from pyspark.sql import functions as F

from wordtide.functions import text as tx
from wordtide.operators import listings as ls


def java_split(s: str, d: str) -> list[str]:
    """Java's ``String.split`` for a literal delimiter: trailing empty fields vanish."""
    if d not in s:
        return [s]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_get(s, d, i):
    if s is None:
        return None
    parts = java_split(s, d)
    return parts[i] if i < len(parts) else None


def drop(s, leading=0, trailing=0):
    if s is None:
        return None
    s = s[leading:]
    return s[:max(len(s) - trailing, 0)]


def post_id(s):
    if s is None or not s.isascii() or not s.isdigit():
        return None
    n = int(s)
    return n if 0 < n < 2 ** 63 else None


def random_texts(alphabet: str, n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


ODD_TEXTS = ["", " ", "   ", "a", "a ", " a", "a  b", "a\tb c", "\n", ">", ">>", "a>", ">a", ";;", "a&&b&", "&"]


def collect(spark, texts, *cols):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", *cols).orderBy("i").collect()
    return [tuple(r)[1:] for r in rows]


def test_split_words_follows_java(spark):
    texts = ODD_TEXTS + random_texts("ab \t", 300, 1)
    got = collect(spark, texts, tx.split_words("t").alias("w"))
    assert [g[0] for g in got] == [java_split(t, " ") for t in texts]


@pytest.mark.parametrize("delim", [">", ";", "&"])
def test_split_field_follows_java(spark, delim):
    texts = ODD_TEXTS + random_texts("ab" + delim, 300, 2)
    cols = [ls.split_field(F.col("t"), delim, i).alias(f"f{i}") for i in (1, 2, 3)]
    got = collect(spark, texts, *cols)
    want = [tuple(java_get(t, delim, i) for i in (1, 2, 3)) for t in texts]
    assert got == want


def test_java_field_matches_split_field(spark):
    texts = ODD_TEXTS + random_texts("a&", 200, 3)
    got = collect(spark, texts, ls.java_field(F.split("t", "&", -1), 1), ls.split_field(F.col("t"), "&", 1))
    assert all(a == b for a, b in got)


def test_split_field_rejects_field_zero():
    with pytest.raises(ValueError):
        ls.split_field(F.col("t"), ">", 0)


def test_inline_parse(spark):
    # a made-up subject cell in the inline layout
    line = '<td class="sbj"><a href="/bbs/view?id=snap00&amp;no=4711">first title</a></td>'
    texts = [line, '<td class="sbj">no link</td>', '<td class="sbj"><a href="x;no=12">t>x</a>', ""]
    got = collect(spark, texts, ls.inline_id_text(F.col("t")), ls.inline_title(F.col("t")))
    want = []
    for t in texts:
        f1 = java_get(t, ">", 1)
        want.append((drop(java_get(f1, ";", 1), 3, 1), drop(java_get(t, ">", 2), 0, 3)))
    assert got == want
    assert got[0] == ("4711", "first title")


def test_post_id(spark):
    texts = ["1", "0", "007", "-5", "12a", "", " 3", "9223372036854775807", "9223372036854775808", "١٢"]
    got = [g[0] for g in collect(spark, texts, tx.post_id("t"))]
    assert got == [post_id(t) for t in texts]


def test_drop_chars(spark):
    texts = ODD_TEXTS + random_texts("abc", 100, 4)
    got = collect(spark, texts, tx.drop_chars("t", leading=3, trailing=1), tx.drop_chars("t", trailing=3))
    assert got == [(drop(t, 3, 1), drop(t, 0, 3)) for t in texts]


def test_strip_terms_one_pass_per_term_in_order(spark):
    terms = ["ㄷ", "jpg", "."]
    texts = ["jㄷpg", "j.pg", "..jpg", "ㄷㄷ", "abc"]
    got = [g[0] for g in collect(spark, texts, tx.strip_terms("t", terms))]
    want = []
    for t in texts:
        for term in terms:
            t = t.replace(term, "")
        want.append(t)
    assert got == want == ["", "jpg", "", "", "abc"]


def test_strip_strong_only_removes_strong(spark):
    got = collect(spark, ["<strong>a</strong> <b>c</b>", "<STRONG>x"], tx.strip_strong("t"))
    assert [g[0] for g in got] == ["a <b>c</b>", "<STRONG>x"]


def test_hashtag_forms(spark):
    texts = ["#Kpop!", "#", "##a#b", "a#b", "#야구"]
    got = collect(spark, texts, tx.is_hashtag("t"), tx.hashtag_word("t"), tx.token_match_form("t"))
    assert got == [(t.startswith("#"), t.replace("#", ""), t.lstrip("#").lower()) for t in texts]


def test_normalise_term(spark):
    got = collect(spark, [" kpop", "trade ", "#야구", "ELECTION", " ##X "], tx.normalise_term("t"))
    assert [g[0] for g in got] == ["kpop", "trade", "야구", "election", "x"]


def test_no_python_udf_in_text_plans(spark):
    df = spark.createDataFrame([("a b",)], "t string")
    plan = df.select(tx.split_words("t"), ls.inline_title(F.col("t")), tx.post_id("t"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_tracked_rows_match_whole_tokens(spark):
    from wordtide.operators import hashtags as ht
    terms = ["kpop", "야구", "goal"]
    # made-up statuses: whole-token matches, substrings that must not match, nulls and empties
    texts = ["#Kpop fans", "KPOP!", "kpopstar", "오늘 #야구 경기", "야구장", "GOAL goal", "", None, "a  kpop",
             "##goal", "go al", "#kpop#"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "status_id long, text string")
    got = sorted(r.status_id for r in ht.tracked_rows(df, terms).collect())
    want = [i for i, t in enumerate(texts)
            if t is not None and any(tok.lstrip("#").lower() in terms for tok in t.split(" "))]
    assert got == want == [0, 3, 5, 8, 9]


def test_many_watch_terms(spark):
    from wordtide.operators import hashtags as ht
    terms = [f"term{i}" for i in range(100_000)]
    # made-up statuses, one landed twice
    rows = [(1, 5, "#Term7 x term99999 term7"), (2, 5, "term100000"), (3, 6, "Term50"), (1, 5, "#Term7 x term99999 term7"), (4, 7, None)]
    df = spark.createDataFrame(rows, "status_id long, created_at long, text string")
    assert {r.status_id for r in ht.tracked_rows(df, terms).collect()} == {1, 3}
    assert sorted(tuple(r) for r in ht.tracked_status_ids(df, terms).collect()) == [(1, 5, 2), (3, 6, 1)]
    assert sorted(r.n_terms for r in ht.tracked_status_ids(df, []).collect()) == [0, 0, 0, 0]
