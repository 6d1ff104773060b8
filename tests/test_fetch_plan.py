"""Fetch planning: start heights, slices and rounds."""

from __future__ import annotations

import pytest

from chainweave.operators import chain as ch

PENDING = "chain_id bigint, from_block bigint, to_block bigint, n_pending bigint"


def slices(spark, lo, hi, batch, task_limit):
    pending = spark.createDataFrame([(1, lo, hi, max(hi - lo + 1, 0))], PENDING)
    return sorted((r.slice_index, r.slice_start, r.slice_end, r.round)
                  for r in ch.fetch_slices(pending, batch, task_limit).collect())


def test_slices_are_half_open_and_cover_the_range(spark):
    assert [(a, b) for _, a, b, _ in slices(spark, 1, 10, 3, 5)] == [(1, 4), (4, 7), (7, 10), (10, 11)]


def test_rounds_cap_the_slices_per_round(spark):
    got = slices(spark, 1, 10, 1, 5)
    assert [(a, r) for _, a, _, r in got if r == 0] == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0)]
    assert max(r for *_, r in got) == 1


def test_empty_range_gives_no_slices(spark):
    assert slices(spark, 11, 10, 5, 30) == []


def heads(spark, ck):
    chains = spark.createDataFrame([(1,)], "chain_id bigint")
    cks = spark.createDataFrame([] if ck is None else [(1, ck)], "chain_id bigint, ck_head bigint")
    tips = spark.createDataFrame([(1, 20)], "chain_id bigint, chain_head bigint")
    return chains, cks, tips


@pytest.mark.parametrize("ck,first", [(None, 10), (10, 11), (12, 13)])
def test_start_height(spark, ck, first):
    [row] = ch.pending_ranges(*heads(spark, ck), start=10).collect()
    assert (row.from_block, row.to_block, row.n_pending) == (first, 20, 20 - first + 1)


def test_stop_caps_the_range(spark):
    [row] = ch.pending_ranges(*heads(spark, None), start=10, stop=15).collect()
    assert (row.from_block, row.to_block, row.n_pending) == (10, 15, 6)


def test_a_chain_without_a_known_head_has_nothing_to_fetch(spark):
    chains, cks, tips = heads(spark, None)
    [row] = ch.pending_ranges(chains, cks, tips.where("false"), start=10, stop=15).collect()
    assert (row.to_block, row.n_pending) == (None, 0)


def test_checkpoint_below_start_is_an_error(spark):
    with pytest.raises(Exception, match="below the start height"):
        ch.pending_ranges(*heads(spark, 5), start=10).collect()
