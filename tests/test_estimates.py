"""Test that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from rollcall.plans.estimates import (
    approx_active_rollup,
    approx_heavy_accounts,
    approx_return_gap_quantiles,
    approx_track_overlap,
)
from rollcall.plans.estimates.audiences import member_sketch_table
from rollcall.sql_specs import spec_sql
from tests.comparing import run_sql
from tests.schools import TINY_SCHOOL, to_epoch, write_school


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Generate two weeks of synthetic activity with more users than any sketch has entries.

    Some users are close to the heavy-hitter threshold.
    """
    rng = np.random.default_rng(0)
    users = np.concatenate(
        [
            rng.integers(0, 150_000, 200_000),
            np.repeat(np.arange(30), np.arange(30) * 30),
        ]
    ).tolist()
    epochs = rng.integers(
        to_epoch("2024-06-02"), to_epoch("2024-06-16"), len(users)
    ).tolist()
    tracks = rng.choice([1, 1, 2, 2, 5], len(users)).tolist()
    tables = {
        "activity": [(*event, 101) for event in zip(users, tracks, epochs)],
        "members": [
            (user_id, None, None, None, None, 10 + user_id % 2)
            for user_id in range(150_000)
        ],
    }
    return write_school(tmp_path_factory.mktemp("crowded"), TINY_SCHOOL | tables)


@pytest.fixture(params=["small", "awkward", "crowded"])
def school(request):
    return request.getfixturevalue(request.param)


def query_event_columns(school, view, columns):
    return zip(
        *run_sql(school, f"SELECT {columns} FROM ({spec_sql(view)})")
        .to_pydict()
        .values()
    )


def test_active_member_counts_are_within_error_bounds(spark, school, tmp_path):
    members = defaultdict(set)
    for user_id, branch_id, day in query_event_columns(
        school, "counted_events", "user_id, branch_id, day - DATE '2024-03-10'"
    ):
        for week in (day // 7, -1) if day >= 0 else ():
            members["branch", branch_id, week].add(user_id)
            members["school", 0, week].add(user_id)

    rollup = approx_active_rollup(spark, school, folder=str(tmp_path))
    estimates = {row[:3]: row.approx_users for row in rollup.collect()}
    assert estimates == pytest.approx(
        {key: len(users) for key, users in members.items()}, rel=0.05, abs=2
    )
    header_bytes, register_count = 40, 2**14
    sketch_rows = member_sketch_table(spark, str(tmp_path)).read().collect()
    assert max(len(row.sketch) for row in sketch_rows) <= header_bytes + register_count


def test_track_overlap_is_within_error_bounds(spark, school):
    known_track_ids = set(run_sql(school, "FROM tracks")["track_id"].to_pylist())
    users_by_track = defaultdict(set)
    for user_id, track_id in query_event_columns(
        school, "usable_events", "user_id, track_id"
    ):
        users_by_track[track_id].add(user_id)

    pairs = approx_track_overlap(spark, school).collect()
    assert sorted(pair[:2] for pair in pairs) == list(
        combinations(sorted(known_track_ids & users_by_track.keys()), 2)
    )
    for pair in pairs:
        users_a = users_by_track[pair.track_a]
        users_b = users_by_track[pair.track_b]
        union = len(users_a | users_b)
        intersection = len(users_a & users_b)
        assert (pair.approx_either, pair.approx_both) == pytest.approx(
            (union, intersection), abs=max(2, 0.05 * union)
        )
        assert 0 <= pair.jaccard == pair.approx_both / pair.approx_either <= 1


def test_heavy_hitters_are_within_error_bounds(spark, school):
    counts = Counter(
        query_event_columns(school, "usable_events", "week_start, user_id")
    )
    totals = Counter(week for week, _ in counts.elements())

    heavy_hitters = approx_heavy_accounts(spark, school).collect()
    assert {key for key, count in counts.items() if count > 0.002 * totals[key[0]]} <= {
        row[:2] for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.week_events == totals[row.week_start]
        assert (
            counts[row[:2]]
            >= 0.001 * row.week_events
            >= abs(row.approx_events - counts[row[:2]])
        )


def test_return_gap_quantiles_are_within_error_bounds(spark, school):
    event_times, gaps = defaultdict(set), defaultdict(list)
    for user_id, track_id, epoch in query_event_columns(
        school, "usable_events", "user_id, track_id, event_epoch"
    ):
        event_times[user_id, track_id].add(epoch)
    for (_, track_id), epochs in event_times.items():
        gaps[track_id] += [curr - prev for prev, curr in pairwise(sorted(epochs))]
    gaps = {
        track_id: sorted(seconds)
        for track_id, seconds in gaps.items()
        if seconds and track_id is not None
    }

    quantiles = sorted(approx_return_gap_quantiles(spark, school).collect())
    assert [row[:2] for row in quantiles] == list(
        product(sorted(gaps), (25, 50, 75, 90, 99))
    )
    assert all(
        a.gap_seconds <= b.gap_seconds
        for a, b in pairwise(quantiles)
        if a.track_id == b.track_id
    )
    for row in quantiles:
        lower_rank, upper_rank = (
            search(gaps[row.track_id], row.gap_seconds)
            for search in (bisect_left, bisect_right)
        )
        assert row.gaps == len(gaps[row.track_id])
        assert lower_rank < upper_rank
        assert 100 * upper_rank >= (row.pct - 0.5) * row.gaps
        assert 100 * lower_rank <= (row.pct + 0.5) * row.gaps
