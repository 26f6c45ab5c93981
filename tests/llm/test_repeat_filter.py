import numpy as np
import pytest

from shoplens.llm import repeat_filter
from shoplens.llm.textbytes import scramble


def keys_of(batch):
    yield scramble(batch["id"].to_numpy().astype(np.uint64) + np.uint64(1))


@pytest.mark.parametrize("expected", [0, 3_000_000])
def test_repeats_pass_and_few_others(spark, expected):
    once, again = spark.range(0, 3_000_000, numPartitions=8), spark.range(0, 3_000_000, 1000, numPartitions=3)
    seen = repeat_filter.build(once.unionByName(again), keys_of, expected)
    keys = scramble(np.arange(1, 3_000_001, dtype=np.uint64))
    passing = repeat_filter.may_repeat(seen, keys)
    assert passing[::1000].all()
    if expected:
        assert passing.mean() < 0.02


def test_one_key_in_all_rows_and_no_rows(spark):
    def same(batch):
        yield np.full(len(batch), 7, np.uint64)

    seen = repeat_filter.build(spark.range(2_500_000), same, 2_500_000)
    assert repeat_filter.may_repeat(seen, np.array([7, 8], np.uint64)).tolist() == [True, False]
    assert not repeat_filter.may_repeat(repeat_filter.build(spark.range(0), same, 0), np.array([7], np.uint64)).any()
