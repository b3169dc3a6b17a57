"""A merge shuffles only the stored requests that may match an update message."""

from datetime import datetime
from itertools import pairwise

import pytest

from authpulse.operators import merging
from authpulse.scaling import joins
from authpulse.scaling.scratch import materialize
from tests.comparing import assert_same_rows, values
from tests.samples import DAY, MONDAY, make_message, make_request, table


def test_requests_without_updates_are_not_shuffled(cramped):
    extract_df = table(
        cramped,
        "pa_requests",
        [make_request(request_id=key) for key in [*map(str, range(500)), "1", None]],
    )
    messages = [
        make_message(i, request_id=str(i), changed_at=MONDAY + 50 * DAY)
        for i in [*range(20), *range(500, 600)]
    ]
    target_df = materialize(merging.with_merge_metadata(extract_df))
    updates_df = table(cramped, "request_updates", messages)
    merged_df = merging.plan_merge(
        target_df, updates_df, datetime(2025, 4, 1)
    ).affected_rows()
    rows = values(merged_df, "request_id", "merge_action")

    ids_by_action = {
        "updated": range(20),
        "kept": range(20, 500),
        "inserted": range(500, 600),
    }
    expected = [(str(i), action) for action, ids in ids_by_action.items() for i in ids]
    assert_same_rows(rows, [*expected, (None, "kept")])
    # A shuffle would separate most consecutively stored request IDs.
    unchanged_ids = [int(key) for key, action in rows if key and action == "kept"]
    assert (
        sum(next_id != prev_id + 1 for prev_id, next_id in pairwise(unchanged_ids)) < 50
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize(("known", "most_words"), [(0, 1000), (200, 1000), (200, 1)])
def test_prefiltered_join_is_exact_with_empty_or_saturated_bloom_filter(
    cramped, monkeypatch, how, known, most_words
):
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    df = cramped.range(900).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END) AS key", "id"
    )
    lookup_df = cramped.range(known).selectExpr("nullif(2 * id, 0) AS key")
    assert_same_rows(
        joins.join_sifted(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )
