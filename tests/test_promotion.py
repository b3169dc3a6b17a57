"""Tests for column pruning in the approval model review. All requests are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from authpulse.plans import promotion
from authpulse.plans.training import TrainingJob
from authpulse.scaling.scratch import materialize
from tests.comparing import values
from tests.samples import DAY, MONDAY, make_request, staged


def test_review_counts_duplicate_requests_without_reading_request_ids(spark, warehouse):
    tables = staged(
        spark,
        make_request(),
        make_request(),
        make_request(submitted_at=MONDAY + 30 * DAY),
    )
    raise_on_read = F.raise_error("the request ids were read").cast("string")
    requests_df = materialize(tables.requests).withColumn("request_id", raise_on_read)
    promotion.review_month(
        TrainingJob(requests_df, tables.payers, tables.procedures),
        date(2025, 2, 1),
        warehouse,
    )
    assert values(warehouse.read(promotion.REVIEWS), "train_rows", "review_rows") == [
        (2, 1)
    ]
