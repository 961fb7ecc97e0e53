"""Named jobs.  Each takes (spark, tables_dir, **parameters) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name, as
``<tables_dir>/<name>.parquet`` (quotes, posts, trend, quote_feed, post_feed).
Jobs that must write (append trend rows, save models, ingest feeds) write into
a fresh workspace under the session's checkpoint folder and return what they
wrote; the underlying ``*_job`` functions take explicit table locations.
"""
