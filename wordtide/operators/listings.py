"""Listing pages and relayed records to post records.

Two board layouts exist:

* **inline** — one line holds both the post id and the title:
  ``<td class="sbj"><a href="...&amp;no=ID">TITLE</a>...``
* **paired** — an anchor line holds the id (``...&idx=ID&...``) and a later
  ``<strong>TITLE</strong>`` line holds the title.

Splits follow Java's ``String.split`` rule that a field exists only
if some non-empty field follows or is it (trailing empty fields vanish).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import text as tx

INLINE_MARK = 'td class="sbj"'
NOTICE_MARK = "[공지]"
STRONG = "<strong>"
LINK = "a href"
RELAY_SEP = ":::"

def java_field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split, or null when Java's split would lack it."""
    rest = F.slice(parts, i + 1, 1 << 30)
    return F.when(F.exists(rest, lambda x: x != ""), F.get(parts, i))


def split_field(text: Column, delimiter: str, i: int) -> Column:
    """Field ``i`` (0-based) of ``text`` split on a one-character delimiter, Java style.

    Java drops trailing empty fields, so the fields that exist are those of
    the text with its trailing delimiters removed.  Stays in generated code.
    Only fields after the first are asked for (``i >= 1``): a text made only
    of delimiters has no field 0 in Java but an empty one here.
    """
    if i < 1:
        raise ValueError("split_field reads fields 1 and later")
    parts = F.split(F.rtrim(text, F.lit(delimiter)), "\\" + delimiter if delimiter in "\\^$.|?*+()[]{}" else delimiter, -1)
    return F.when(F.size(parts) > i, F.get(parts, i))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Fetches that answered (status >= 200, html present)."""
    return pages.where((F.col("status") >= 200) & F.col("html").isNotNull())


def page_lines(pages: DataFrame) -> DataFrame:
    """Every LF-separated piece of every usable page, with its 0-based line_no."""
    return (usable_pages(pages)
            .select("snapshot_id", "source", "batch_id",
                    F.posexplode(F.split("html", "\n", -1)).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("int")))


def inline_id_text(line: Column) -> Column:
    """Id text of an inline line: field 1 of '>' split, field 1 of ';' split, less 3+1 chars."""
    return tx.drop_chars(split_field(split_field(line, ">", 1), ";", 1), leading=3, trailing=1)


def inline_title(line: Column) -> Column:
    """Title of an inline line: field 2 of the '>' split less 3 trailing characters."""
    return tx.drop_chars(split_field(line, ">", 2), trailing=3)


def paired_title(line: Column) -> Column:
    """Title from a paired title line: a space, cut before ':::', strong tags removed."""
    return tx.strip_strong(F.get(F.split(F.concat(F.lit(" "), line), RELAY_SEP, -1), 0))


def anchor_key(marker: Column) -> Column:
    """Parameter name the id follows on an anchor line, e.g. ``idx=`` for ``blea01&idx``."""
    return F.concat(F.substring_index(marker, "&", -1), F.lit("="))


def anchor_id_text(line: Column, marker: Column) -> Column:
    """Id text of an anchor line: its second '&' field with the parameter name removed."""
    return F.replace(split_field(line, "&", 1), anchor_key(marker), F.lit(""))


def _is_title_line(line: Column) -> Column:
    return line.contains(STRONG) & ~line.contains(LINK)


def page_entries(pages: DataFrame) -> DataFrame:
    """Candidate post lines of usable pages joined with their board.

    Columns: the page columns (without ``html``), ``id_line`` (true for the
    line the id was read from: an inline subject line or a paired anchor),
    ``id_line_no``, ``line_no`` (the title line), ``id_text``, ``line`` and
    ``title``.  Paired anchors appear once as an id line; each paired title
    line that follows an anchor with no title line in between appears with
    that anchor's id.

    Lines are exploded once in generated code and filtered to subject,
    anchor and title lines.  Pairing needs the latest anchor before each
    title: a window per ``snapshot_id`` (one page, a bounded group) over the
    reduced rows, whose shuffle carries ids and titles rather than pages.
    """
    keep = [c for c in pages.columns if c != "html"]
    lines = (usable_pages(pages)
             .select(*keep, F.posexplode(F.split("html", "\n", -1)).alias("line_no", "line"))
             .withColumn("line_no", F.col("line_no").cast("int")))
    line, layout = F.col("line"), F.col("layout")
    is_inline = (layout == "inline") & line.contains(INLINE_MARK) & ~line.contains(NOTICE_MARK)
    is_anchor = (layout == "paired") & line.contains(F.col("anchor_marker"))
    is_title = (layout == "paired") & ~line.contains(F.col("anchor_marker")) & _is_title_line(line)
    kind = F.when(is_inline, F.lit("i")).when(is_anchor, F.lit("a")).when(is_title, F.lit("t"))
    rows = (lines.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(*keep, "kind", "line_no",
                    F.when(F.col("kind") == "i", inline_id_text(line))
                    .when(F.col("kind") == "a", anchor_id_text(line, F.col("anchor_marker"))).alias("own_id"),
                    F.when(F.col("kind") != "a", line).alias("line"),
                    F.when(F.col("kind") == "i", inline_title(line))
                    .when(F.col("kind") == "t", paired_title(line)).alias("own_title")))
    w = Window.partitionBy("snapshot_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    anchor = F.when(F.col("kind") == "a", F.struct(F.col("line_no").alias("n"), F.col("own_id").alias("id")))
    ctx = (rows.withColumn("pa", F.max(anchor).over(w))
           .withColumn("pt", F.max(F.when(F.col("kind") == "t", F.col("line_no"))).over(w)))
    paired_ok = F.col("pa").isNotNull() & (F.col("pt").isNull() | (F.col("pa.n") > F.col("pt")))
    k = F.col("kind")
    return (ctx.where((k != "t") | paired_ok)
            .select(*keep, (k != "t").alias("id_line"),
                    F.when(k == "t", F.col("pa.n")).otherwise(F.col("line_no")).alias("id_line_no"),
                    F.when(k != "a", F.col("line_no")).alias("line_no"),
                    F.when(k == "t", F.col("pa.id")).otherwise(F.col("own_id")).alias("id_text"),
                    "line", F.col("own_title").alias("title")))


def post_records(entries: DataFrame) -> DataFrame:
    """Entries that yield a post: a valid id and a title line."""
    pid = tx.post_id("id_text")
    return (entries.where(pid.isNotNull() & F.col("line_no").isNotNull() & F.col("title").isNotNull())
            .withColumn("post_id", pid))


def relay_values(entries: DataFrame, *keep: str) -> DataFrame:
    """Tagged relay records a page produces, in the format the relay carries, with the columns to ``keep``.

    Inline: ``source:::line`` for every subject line.  Paired:
    ``source:::id::: line`` for every title line paired with a valid id.
    """
    pid = tx.post_id("id_text")
    inline = F.concat(F.col("source"), F.lit(RELAY_SEP), F.col("line"))
    paired = F.concat(F.col("source"), F.lit(RELAY_SEP), pid.cast("string"), F.lit(RELAY_SEP + " "), F.col("line"))
    value = F.when(F.col("layout") == "inline", inline).otherwise(paired)
    ok = (F.col("layout") == "inline") | (pid.isNotNull() & F.col("line_no").isNotNull() & ~F.col("id_line"))
    return entries.where(ok).select("snapshot_id", "source", "line_no", value.alias("value"), *keep)


def relay_tag_candidates(value: Column) -> Column:
    """Every string that could be a board name right before a ``:::`` in ``value``.

    Board names are letters then digits and never a substring of another
    board's name, so a board's tag occurs exactly when its name is a suffix
    of an alphanumeric run that ends at a ``:::``.  The candidate list is
    bounded by the record's length, which makes routing an equi-join on
    ``source`` instead of a containment test against every board.
    """
    runs = F.regexp_extract_all(value, F.lit("([A-Za-z0-9]+):::"), 1)
    suffixes = F.transform(runs, lambda r: F.transform(F.sequence(F.lit(1), F.length(r)),
                                                       lambda i: F.substring(r, i, 1 << 30)))
    return F.array_distinct(F.flatten(suffixes))


def relay_entries(records: DataFrame, boards: DataFrame, broadcast_boards: bool = True) -> DataFrame:
    """Route relay records to every board whose ``source:::`` tag they contain and parse them.

    Returns one row per (record, board): ``record_id, received_at, value,
    source, layout, id_text, title`` (id text and title null when missing).
    """
    cand = records.select("*", F.explode(relay_tag_candidates(F.col("value"))).alias("source"))
    b = boards.select("source", "layout")
    routed = cand.join(F.broadcast(b) if broadcast_boards else b, "source", "inner")
    body = F.substring(F.col("value"), F.length("source") + 4, 1 << 30)
    parts = F.split("value", RELAY_SEP, -1)
    id_text = F.when(F.col("layout") == "inline", inline_id_text(body)).otherwise(java_field(parts, 1))
    title = (F.when(F.col("layout") == "inline", inline_title(body))
             .otherwise(tx.strip_strong(java_field(parts, 2))))
    return routed.select("*", id_text.alias("id_text"), title.alias("title"))
