"""The secret network on keys of forms that the patterns don't know.  All keys and texts are made up for the test."""

import random

from pyspark.sql import functions as F

from wordtide.llm import secret_scan

SMALL, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
MIXED = SMALL + SMALL.upper() + DIGITS


def test_finds_unseen_keys_and_leaves_harmless_strings(spark):
    rnd = random.Random(11)
    syllables = ["tion", "er", "the", "an", "re", "sch", "keit", "que", "eau", "in", "st", "on"]
    word = lambda n: "".join(rnd.choices(syllables, k=n))
    prose = lambda: " ".join(word(rnd.randint(1, 4)) for _ in range(20))
    key = lambda letters, n: "".join(rnd.choices(letters, k=n))
    forms = {
        "path": lambda: f"com/{word(3)}/{key(DIGITS, 8)}/{word(2)}/{key(MIXED, 24)}",
        "prefix": lambda: f"ghx_{key(MIXED, 36)}",
        "base64": lambda: f"{key(MIXED + '+/', 40)}==",
        "capitals": lambda: key(SMALL.upper() + "234567", 32),
        "letters": lambda: key(SMALL + SMALL.upper(), 32),
        "small": lambda: f"sk-{key(SMALL + DIGITS, 32)}",
    }
    harmless = [lambda: key(DIGITS, 16), lambda: word(6), lambda: word(5).upper(), lambda: "-".join(word(2) for _ in range(4)), lambda: f"{word(3)}/{word(3)}/{rnd.randint(1990, 2030)}"]
    texts = [(f'{prose()} token = "{key("abcdef" + DIGITS, 40)}" {prose()}', None) for _ in range(300)]
    texts += [(f"{prose()} {rnd.choice(harmless)()} {prose()}", "harmless") for _ in range(2500)]
    texts += [(f"{prose()} {make()} {prose()}", name) for name, make in forms.items() for _ in range(50)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    known = docs.where(F.col("doc_id") < 2000)  # no key among them but those that the patterns find
    found = {r.doc_id for r in secret_scan.scan_documents(docs, known).collect() if r.learned}
    share = lambda name: sum(i in found for i, (_, kind) in enumerate(texts) if kind == name) / sum(kind == name for _, kind in texts)
    assert {name: share(name) for name in forms if share(name) < 0.9} == {}
    assert share("harmless") <= 0.01


def test_windows_cover_the_whole_candidate():
    text = "x" * 500 + "y" * 100 + "z" * 77
    windows = secret_scan._windows(text, 500, 600)
    assert sum(w[24:56].count("y") for w in windows) >= 100 and windows[-1][24:56].rstrip("\0").endswith("y") and all(len(w) == 64 for w in windows)
    for length in range(1, 120):
        starts = range(0, max(1, length - 16), 16)
        assert len(secret_scan._windows("k" * length, 0, length)) == len(starts) and starts[-1] + 32 >= length


def test_network_learns_from_every_string(spark, monkeypatch):
    rnd = random.Random(12)
    key = lambda letters, n: "".join(rnd.choices(letters, k=n))
    texts = [f"token = {key('abcdef' + DIGITS, 32)} and {key(SMALL, 14)}" for _ in range(400)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    seen, shown = spark.sparkContext.accumulator(0), secret_scan._shown

    def counted(group):
        seen.add(group.num_rows)
        return shown(group)

    monkeypatch.setattr(secret_scan, "FIRST_EXAMPLES", 20)
    monkeypatch.setattr(secret_scan, "TASK_EXAMPLES", 300)
    scanned = docs.mapInArrow(secret_scan._scan, secret_scan._FOUND).persist()
    strings = scanned.selectExpr("explode(candidates) AS x").selectExpr("explode(x.windows) AS w", "x.label").distinct()
    monkeypatch.setattr(secret_scan, "_shown", counted)
    network = secret_scan.learn_network(scanned)
    assert network.threshold <= secret_scan.MOST_PROBABILITY
    assert seen.value == strings.count()
