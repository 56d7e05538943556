"""Mix sources to target weights with weighted random sampling.

Every document gets an exponential key, -ln(u) / quality, where u is a hash of
its id.  Taking documents in the order of their keys is Efraimidis-Spirakis
sampling without replacement: good documents tend to come first.  A source
whose target exceeds its size is first taken whole, once or more often; the
rest of its target is filled in key order until the words run out.

All steps are DataFrame aggregates.  The key at which a source's budget ends is
found by summing sizes per key range and looking closer only into the range
where the budget ends, so no task ever orders all documents of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtide.llm.corpus import corpus_table
from wordtide.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is taken at most so many times.
MAX_EPOCHS = 3.0
#: Key ranges looked at in each of two passes.
BINS = 4096


def n_words(text: Column) -> Column:
    """Number of words, divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality from 0.1 to 1: the share of the text's characters that are letters, white space aside."""
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    others = F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]"))
    return 0.1 + 0.9 * F.coalesce(letters / F.greatest(letters + others, F.lit(1)), F.lit(0.0))


def sampling_key(doc_id: Column, quality: Column, seed: int = 1) -> Column:
    """Exponential key -ln(u) / quality; reruns give the same key."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / quality


def _targets(sources: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Target of each source: its weight's share of all words, at most ``max_epochs`` times its size.

    What capped sources leave is shared by weight among the others.  With the
    sources ordered by size over weight, the first whose share stays under its
    cap tells how many words a unit of weight gets.  There is one row per
    source here, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * max_epochs
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) + cap)
             / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
            .withColumn("_level", level)
            .withColumn("_unit", F.max(F.when(F.col("_level") * F.col("weight") <= cap, F.col("_level"))).over(everything))
            .withColumn("target", F.least(cap, F.coalesce(F.col("_unit") * F.col("weight"), cap)))
            .drop("_level", "_unit", "weight"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: size, target, whole epochs, and the key where its budget ends.

    ``sized`` has ``source``, ``size`` and ``key``.  It is read a few times and
    should be a stored, narrow table.
    """
    plan = materialize(_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
                       .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
                       .withColumn("_before", F.lit(0.0))
                       .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing-targets")
    place = (1 - F.exp(-F.col("key"))) * BINS
    level = sized.where("size > 0").withColumns({"_bin": F.floor(place), "_fine": F.floor((place - F.floor(place)) * BINS)})
    ends = plan.select(F.col("source").alias("_source"), "_before", "_rest")
    found: list[str] = []
    for step in ("_bin", "_fine", "key"):
        # sum sizes per key range, and keep the range in which each source's budget ends
        same = F.col("source").eqNullSafe(F.col("_source"))
        for c in found:
            same = same & (F.col(c) == F.col(f"_at{c}"))
        running = F.sum("_size").over(Window.partitionBy("source").orderBy(step).rowsBetween(Window.unboundedPreceding, 0))
        ends = (level.join(ends, same).groupBy("source", step, "_before", "_rest", *[f"_at{c}" for c in found])
                .agg(F.sum("size").alias("_size"))
                .withColumn("_sum", F.col("_before") + running)
                .where((F.col("_sum") >= F.col("_rest")) & (F.col("_sum") - F.col("_size") < F.col("_rest")))
                .select(F.col("source").alias("_source"), (F.col("_sum") - F.col("_size")).alias("_before"), "_rest", F.col("_size"),
                        *[f"_at{c}" for c in found], F.col(step).alias(f"_at{step}")))
        ends = materialize(ends.drop("_size") if step != "key" else ends, "mixing-ends")
        found.append(step)
    cut = ends.select("_source", F.col("_atkey").alias("cut_key"), ((F.col("_rest") - F.col("_before")) / F.col("_size")).alias("cut_share"))
    return materialize(plan.drop("_before", "_rest").join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mixing-plan")


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``taken``, the words that the mix takes of each document.

    Documents before the cut are taken whole.  The document at the cut gives its
    first words only; documents that tie there share what is left.
    """
    plan = plan.withColumnRenamed("source", "_source")
    last = (F.when(F.col("cut_key").isNull() | (F.col("key") > F.col("cut_key")), F.lit(0))
            .when(F.col("key") < F.col("cut_key"), F.col("size"))
            .otherwise(F.round(F.col("size") * F.col("cut_share"))).cast("long"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("taken", F.col("epochs") * F.col("size") + last).drop("cut_key", "cut_share"))


def sized_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """``source``, ``size`` in words and sampling ``key`` of every document, with the columns to ``keep``."""
    names = dict.fromkeys(("doc_id", "source", *keep))
    return docs.select(*names, n_words(F.col("text")).alias("size"), sampling_key(F.col("doc_id"), letter_share(F.col("text"))).alias("key"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with all of its columns.

    A document taken in part keeps its first words, divided by single spaces.
    Null and empty texts have no words and are never taken.
    """
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    plan = mixing_plan(materialize(sized_documents(docs), "mixing-sizes"))
    taken = with_taken(sized_documents(docs, "text", "lang", "n_chars"), plan)
    part = F.col("taken") - F.col("size") * F.col("_copy")
    words = F.split(F.ltrim(F.regexp_replace("text", SPACE, " ")), " ")
    return (taken.where("taken > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))))
            .withColumn("text", F.when(part >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, part.cast("int")), " ")))
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document the mix takes.

    A null or empty text has size 0 and is not taken.  A null source is a
    source of its own, after all others.  Repeated rows count each.
    """
    sized = materialize(sized_documents(corpus_table(spark, tables_dir, "documents")), "mixing-sizes")
    return (with_taken(sized, mixing_plan(sized))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
