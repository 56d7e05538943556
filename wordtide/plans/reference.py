"""Reference SQL for the queries, as a second statement of what they return.

The ``.sql`` files beside this module are written for DuckDB over the landed
tables registered as views under their own names; the tests run them and
compare their rows with the Spark queries.  ``_statuses.sql`` is a shared
prelude (deduplicated statuses and their hashtag occurrences), not a query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> (SQL file, parameters).
QUERIES: dict[str, tuple[str, dict]] = {
    "hashtag_occurrences": ("hashtag_occurrences", {}),
    "popular_hashtags_60s": ("popular_hashtags", {"length": 60}),
    "popular_hashtags_10s": ("popular_hashtags", {"length": 10}),
    "window_tag_counts": ("window_tag_counts", {}),
    "window_distinct_tags": ("window_distinct_tags", {}),
    "trend_report": ("trend_report", {}),
    "tracked_popular_hashtags": ("tracked_popular_hashtags", {}),
    "hourly_hashtag_counts": ("hourly_hashtag_counts", {}),
    "author_tag_share": ("author_tag_share", {}),
    "hashtag_running_counts": ("hashtag_running_counts", {}),
    "hashtag_burst": ("hashtag_burst", {}),
    "index_withdrawals": ("index_withdrawals", {}),
    "keyword_backfill": ("keyword_backfill", {}),
    "trend_episodes": ("trend_episodes", {}),
    "word_list_impact": ("word_list_impact", {}),
    "forum_post_records": ("forum_post_records", {}),
    "forum_keywords": ("forum_keywords", {}),
    "forum_keyword_documents": ("forum_keyword_documents", {}),
    "page_lines": ("page_lines", {}),
    "forum_posts": ("forum_posts", {}),
    "gate_marks_history": ("gate_marks_history", {}),
    "forum_keyword_marks": ("forum_keyword_marks", {}),
    "late_posts": ("late_posts", {}),
    "post_title_edits": ("post_title_edits", {}),
    "keyword_running_counts": ("keyword_running_counts", {}),
    "hourly_top_keywords": ("hourly_top_keywords", {}),
    "keyword_first_seen": ("keyword_first_seen", {}),
    "keyword_cooccurrence": ("keyword_cooccurrence", {}),
    "board_poll_gaps": ("board_poll_gaps", {}),
    "page_fetch_health": ("page_fetch_health", {}),
    "top_keywords_sliding": ("top_keywords_sliding", {}),
    "post_keywords": ("post_keywords", {}),
    "page_relay_records": ("page_relay_records", {}),
    "page_quarantine": ("page_quarantine", {}),
    "relay_post_records": ("relay_post_records", {}),
    "relay_keywords": ("relay_keywords", {}),
    "relay_keywords_restart": ("relay_keywords", {"relay_start": "coalesce(km.mark, 0)",
                                                  "relay_filter": "km.saved_at IS NULL OR p.received_at >= km.saved_at"}),
    "relay_keyword_documents": ("relay_keyword_documents", {}),
    "relay_quarantine": ("relay_quarantine", {}),
    "relay_batch_counts": ("relay_batch_counts", {}),
    "relay_redeliveries": ("relay_redeliveries", {}),
}

RELAY_DEFAULTS = {"relay_start": "0", "relay_filter": "TRUE"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The DuckDB SQL stating what ``query`` returns."""
    file, params = QUERIES[query]
    values = {**RELAY_DEFAULTS, **params}
    relay = _prelude("_relay").format(**values)
    return _read(file).format(statuses=_prelude("_statuses"), forum=_prelude("_forum"), relay=relay, **values)


def _prelude(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))
