"""Tables: appends, snapshot replacement, day layout with pruned reads."""


from tests.conftest import data_dir
from tidemark.sources.tables import append_table, commit_segment_once, create_table, read_table, replace_table


def test_append_and_replace(spark, scratch_dir):
    loc = f"{scratch_dir}/t"
    create_table(spark.range(3), loc)
    append_table(spark.range(3, 5), loc)
    assert sorted(r.id for r in read_table(spark, loc).collect()) == [0, 1, 2, 3, 4]
    replace_table(read_table(spark, loc).filter("id % 2 = 0"), loc)
    assert sorted(r.id for r in read_table(spark, loc).collect()) == [0, 2, 4]
    append_table(spark.range(9, 10), loc)
    assert sorted(r.id for r in read_table(spark, loc).collect()) == [0, 2, 4, 9]


def test_backfill_in_place(spark, scratch_dir):
    from tidemark.plans import model, text

    d = data_dir("odd")
    loc = f"{scratch_dir}/posts"
    create_table(spark.read.parquet(f"{d}/posts.parquet"), loc)
    model.train_price_model_job(spark, text.training_rows(spark, d), f"{scratch_dir}/models")
    scored = model.score_unscored_job(spark, loc, loc, f"{scratch_dir}/models")
    assert scored.count() > 0
    assert read_table(spark, loc).filter("prediction IS NULL").count() == 0
    assert model.score_unscored_job(spark, loc, loc, f"{scratch_dir}/models").count() == 0


def test_plain_parquet_is_not_written_into(spark, scratch_dir):
    import pytest

    plain = f"{scratch_dir}/plain"
    spark.range(3).write.parquet(plain)
    with pytest.raises(ValueError):
        append_table(spark.range(1), plain)
    assert read_table(spark, plain).count() == 3


def test_compact_keeps_rows_in_fewer_files(spark, scratch_dir):
    import glob

    from tidemark.sources.tables import compact_table

    loc = f"{scratch_dir}/t"
    create_table(spark.range(0, 10), loc)
    for i in range(1, 6):
        append_table(spark.range(i * 10, i * 10 + 10).repartition(3), loc)
    before = len(glob.glob(f"{loc}/snapshot=000000/**/*.parquet", recursive=True))
    compact_table(spark, loc, rows_per_file=100)
    after = len(glob.glob(f"{loc}/snapshot=000001/**/*.parquet", recursive=True))
    assert sorted(r.id for r in read_table(spark, loc).collect()) == list(range(60))
    assert after == 1 < before


def test_rows_appended_during_a_replacement_stay(spark, scratch_dir):
    import pytest

    loc = f"{scratch_dir}/t"
    create_table(spark.range(5), loc)
    commit_segment_once(spark.range(5, 6), loc, "batch-0")
    image, other = read_table(spark, loc), read_table(spark, loc)
    append_table(spark.range(6, 7), loc)
    replace_table(image.filter("id > 0"), loc)
    commit_segment_once(spark.range(7, 8), loc, "batch-1")
    assert not commit_segment_once(spark.range(5, 6), loc, "batch-0")  # re-run after the replacement
    assert sorted(r.id for r in read_table(spark, loc).collect()) == [1, 2, 3, 4, 5, 6, 7]
    with pytest.raises(RuntimeError):
        replace_table(other, loc)
    replace_table(read_table(spark, loc).filter("id > 1"), loc)
    assert sorted(r.id for r in read_table(spark, loc).collect()) == [2, 3, 4, 5, 6, 7]
