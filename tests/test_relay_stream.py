"""The relay keyword stream over records and over lines of text, stopped, resumed and fed again."""

from pyspark.sql import functions as F

from compare import rows_spark
from wordtide.operators import listings as ls
from wordtide.plans import forum, relay
from wordtide.sources.tables import RELAY_RECORDS, read_table
from wordtide.streaming import relay_stream

BOARDS = "source string, layout string, anchor_marker string"
# boards and posts made up for the tests
BOARD_ROWS = [("inn1", "inline", None), ("pair2", "paired", "b&idx")]


def inline(post_id, title):
    return f'inn1:::<td class="sbj"><a href="/v?id=x&amp;no={post_id}">{title}</a></td>'


def paired(post_id, title):
    return f"pair2:::{post_id}::: <strong>{title}</strong>"


def write(spark, folder, rows):
    relay_stream.write_relay_lines(spark.createDataFrame(rows, "batch_id long, value string"), f"{folder}/lines")


def test_text_hand_off_gives_the_forum_keywords(spark, sf01):
    boards = read_table(spark, sf01, "boards")
    entries = ls.page_entries(forum.attach_boards(read_table(spark, sf01, "page_snapshots"), boards))
    got, want = relay_stream.relay_text_keywords_query(spark, sf01), forum.forum_keywords_query(spark, sf01)
    # titles with the field separator are cut at another place
    split = ls.post_records(entries).where(F.col("line").contains(":::")).select("source", "post_id").distinct()
    same = [rows_spark(rows.join(split, ["source", "post_id"], "left_anti").select(*want.columns)) for rows in (got, want)]
    assert same[0] == same[1] and same[0]


def test_record_stream_equals_batch(spark, sf01):
    assert rows_spark(relay_stream.relay_keywords_stream_query(spark, sf01)) == rows_spark(relay.relay_keywords_query(spark, sf01))


def test_an_id_may_not_end_in_a_line_end(spark):
    from wordtide.functions.text import post_id
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(post_id("t")).collect()] == [12, None, None]


def test_few_tasks_list_the_folders_of_many_batches(spark, tmp_path):
    for batch in range(60):
        (tmp_path / f"batch_id={batch}").mkdir()
        (tmp_path / f"batch_id={batch}" / "a.txt").write_text("made up for the test\n")
    context, most = spark.sparkContext, 4 * spark.sparkContext.defaultParallelism
    context.setJobGroup("listing", "folders of batches")
    try:
        relay_stream.relay_lines(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("listing")]
    tasks = [context.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= most < 60
