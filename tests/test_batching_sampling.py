"""Laws of batching, padding, positions and sampling, at several partitionings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voxframe.operators import batching as B, sampling as S
from voxframe.operators.positions import with_position


@pytest.fixture(scope="module")
def lengths(spark):
    rows = [(i * 7 + 3, (i * 37) % 23) for i in range(500)]
    return spark.createDataFrame(rows, "utt_id long, length int")


@pytest.mark.parametrize("parts", [1, 7])
def test_length_batches_laws(spark, lengths, parts):
    plan = B.length_batches(lengths.repartition(parts), 8, 42).collect()
    assert len(plan) == 500 and len({r.utt_id for r in plan}) == 500
    groups = {}
    for r in plan:
        groups.setdefault((r.bucket, r.batch), []).append(r.length)
    assert max(len(g) for g in groups.values()) <= 8
    for (bucket, batch), g in groups.items():
        nxt = groups.get((bucket, batch + 1))
        if nxt:
            assert min(g) >= max(nxt)
    other = {r.utt_id: (r.bucket, r.batch) for r in B.length_batches(lengths.repartition(3), 8, 42).collect()}
    assert other == {r.utt_id: (r.bucket, r.batch) for r in plan}


def test_epoch_plan_covers_each_row_per_epoch(spark, lengths):
    plan = B.epoch_batches(lengths, 3, 8, 42).collect()
    assert len(plan) == 1500
    per_epoch = {}
    for r in plan:
        per_epoch.setdefault(r.epoch, set()).add(r.utt_id)
    assert all(len(s) == 500 for s in per_epoch.values())


@pytest.mark.parametrize("parts", [1, 5])
def test_positions_are_dense_and_ordered(spark, lengths, parts):
    got = with_position(lengths.repartition(parts), "utt_id", partitions=4).collect()
    assert sorted((r.position, r.utt_id) for r in got) == list(enumerate(sorted(r.utt_id for r in got)))


def test_padding_worked_cases(spark):
    df = spark.createDataFrame([
        (1, [[1.0], [1.0], [1.0]], [1, 2, 0, 3]), (2, [[2.0]], [3, 1, -100]),
    ], "utt_id long, features array<array<float>>, labels array<int>").withColumn("batch", F.lit(0))
    rows = {r.utt_id: r for r in B.pad_labels(B.pad_features(df)).collect()}
    assert rows[1].mask == [1, 1, 1] and rows[2].mask == [1, 0, 0]
    assert rows[2].padded_features == [[2.0], [0.0], [0.0]]
    assert rows[1].labels == [1, 2, 0, 3] and rows[2].labels == [3, 1, -100, -100]


def test_collate_one_row_per_batch(spark, lengths):
    df = B.length_batches(lengths, 8, 1).withColumn("labels", F.array(F.col("length")))
    df = B.pad_labels(df, batch=("bucket", "batch"))
    out = B.collate(df, batch=("bucket", "batch"), columns=("labels",)).collect()
    assert sum(len(r.utt_ids) for r in out) == 500
    assert all(len(r.utt_ids) <= 8 for r in out)


@pytest.mark.parametrize("parts", [1, 6])
def test_sampling_is_reproducible(spark, lengths, parts):
    a = S.sample_rows(lengths.repartition(parts), 20, 42).collect()
    b = S.sample_rows(lengths.repartition(3), 20, 42).collect()
    assert sorted(a) == sorted(b) and len({r.utt_id for r in a}) == 20
    assert S.sample_rows(lengths, 1000, 42).count() == 500
    w = S.sample_with_replacement(lengths.repartition(parts), 300, 7).collect()
    assert sorted(r.draw for r in w) == list(range(300))
    w2 = S.sample_with_replacement(lengths.repartition(2), 300, 7).collect()
    assert sorted((r.draw, r.utt_id) for r in w) == sorted((r.draw, r.utt_id) for r in w2)


def test_row_at_and_out_of_range(spark, lengths):
    assert S.row_at(lengths, 10).first().utt_id == 73
    with pytest.raises(Exception, match="out of range"):
        S.row_at(lengths, 500).collect()


def test_epochs_reshuffle(spark, lengths):
    plan = B.epoch_batches(lengths, 2, 8, 42).collect()
    by_epoch = [{r.utt_id: (r.bucket, r.batch) for r in plan if r.epoch == e} for e in (0, 1)]
    assert by_epoch[0] != by_epoch[1]


def test_positions_without_exchange_reuse(spark, lengths):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(lengths.repartition(5), "utt_id", partitions=4).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sorted((r.position, r.utt_id) for r in got) == list(enumerate(sorted(r.utt_id for r in got)))


def test_positions_of_a_wide_table_in_several_files(spark, tmp_path):
    rows = spark.range(120_000).select((F.col("id") * 7919 % 120_011 + 5).alias("utt_id"), F.repeat(F.lit("x"), 30).alias("text"),
                                       F.rand(1).alias("other"), F.array(F.col("id"), F.col("id")).alias("labels"))
    rows.repartition(7).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    ids = sorted(r[0] for r in wide.select("utt_id").collect())
    got = dict(with_position(wide, "utt_id").select("position", "utt_id").collect())
    assert got == dict(enumerate(ids))
    assert [S.row_at(wide, i).first().utt_id for i in (0, 61_234, 119_999)] == [ids[0], ids[61_234], ids[119_999]]
    sizes = B.sequential_batches(wide, 8).groupBy("batch").count().groupBy("count").count().collect()
    assert [tuple(r) for r in sizes] == [(8, 15_000)]
    assert S.sample_with_replacement(wide, 500, 7).count() == 500
