"""wordtide: keyword and hashtag trend jobs on Spark DataFrames.

Forum listing pages, relayed title records and raw listing bytes become
cleaned, gated, de-duplicated keywords; short posts become hashtag documents
and sliding-window trend rankings.  Every job is a DataFrame plan that runs
the same on stored tables and, where it says so, on Structured Streaming.
"""
