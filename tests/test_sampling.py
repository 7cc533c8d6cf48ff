"""Hash-ordered splits and folds against a plain sort."""

from __future__ import annotations

import hashlib

from tribo.operators import sampling


def test_positions_follow_the_hash_order_without_moving_rows_to_a_checkpoint(spark, tmp_path):
    label = lambda i: None if i % 50 == 0 else int(i % 7 == 0)
    spark.createDataFrame([(i, label(i)) for i in range(10_000)], "id long, label int").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    split, folds = sampling.stratified_split(rows, "id", "label", 0.2, 3), sampling.stratified_folds(rows, "id", "label", 4, 3)
    assert all("/rows/" in path for path in split.inputFiles()) and split.inputFiles()
    parts, numbers = {r.id: r.split for r in split.collect()}, {r.id: r.fold for r in folds.collect()}
    assert len(parts) == len(numbers) == 10_000 and split.columns == ["id", "label", "split"]
    for of in (None, 0, 1):
        order = sorted((i for i in range(10_000) if label(i) == of), key=lambda i: hashlib.md5(f"{i}:3".encode()).hexdigest())
        held_out = int(len(order) * 0.2 + 0.5)
        assert [parts[i] for i in order] == ["test"] * held_out + ["train"] * (len(order) - held_out)
        assert [numbers[i] for i in order] == [at % 4 for at in range(len(order))]
