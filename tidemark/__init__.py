"""tidemark: price-trend and post-text analytics on Spark DataFrames.

The package turns two feeds, order-book quotes and social posts, into
time-series tables, derives a per-minute price trend in batch, incrementally
and on streams, labels posts with the price move that followed them, trains
and applies a text classifier, and reports feed rates and processing delay.

Layout:
  functions/  column expressions (time buckets, JSON fields, text tokens, stems)
  sources/    table and feed readers and writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      the named jobs, each a function of (spark, tables_dir)
  streaming/  Structured Streaming jobs (ingest, scoring, live trend)
"""

MAIN_SYMBOL = "ZOLUSDX"
MAIN_KEYWORD = "zolcoin"
