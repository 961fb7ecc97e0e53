"""The command-line runner writes one job's result as Parquet."""
from tidemark.__main__ import jobs


def test_lists_every_plan_job():
    names = set(jobs())
    assert {"minute_trend", "decode_quote_feed", "train_price_model", "ingest_quote_feed"} <= names


def test_parameters_take_the_type_of_their_default():
    from tidemark.__main__ import converted

    def job(spark, tables_dir, symbols=("A",), size=3, share=0.5, name="x"):
        return None

    given = {"symbols": "A,B", "size": "4", "share": "0.25", "name": "4"}
    assert {k: converted(job, k, v) for k, v in given.items()} == {"symbols": ["A", "B"], "size": 4, "share": 0.25, "name": "4"}
