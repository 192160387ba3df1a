"""Test that streaming jobs are independent of batching and recover from mid-batch failures."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsieve import storage
from claimsieve.operators.skew import HOT_KEY_ROWS_SETTING
from claimsieve.schema import INPATIENT, OUTPATIENT
from claimsieve.streaming import claims, uploads
from tests import samples
from tests.support import settings

CLAIM_LAYOUTS = (INPATIENT, OUTPATIENT)


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


def make_outpatient_claim(claim_id, provider, reimbursed, month_received):
    return {
        "ClaimID": claim_id,
        "Provider": provider,
        "InscClaimAmtReimbursed": reimbursed,
        "ClaimStartDt": date(2024, 1, 10),
        "ReceivedAt": datetime(2024, month_received, 10, 2, 30, 0, 999),
        "ClmDiagnosisCode_1": f"as of {month_received}",
    }


def test_uploads_load_exactly_once_and_clean_up_scratch_files(
    spark, tmp_path, out, monkeypatch
):
    original_map_concurrently = uploads.map_concurrently

    def write_then_fail(*args):
        original_map_concurrently(*args)
        raise RuntimeError("stopped")

    input_dirs = samples.write_csv_delivery(tmp_path / "inbox")
    scratch_dir = storage.scratch_path(spark, "unused").rpartition("/")[0]
    scratch_before = storage.list_names(spark, scratch_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(uploads, "map_concurrently", write_then_fail)
        uploads.load_uploads(spark, input_dirs, out).result()

    # Synthetic file with one deliberately malformed row.
    lines = [
        "InscClaimAmtReimbursed,Provider,BeneID,ClaimID",
        "0.015,P1,B1,NA",
        "x,P1,B1,C1",
        "2",
    ]
    (tmp_path / "inbox" / "op" / "b.csv").write_text("\n".join(lines))
    summary = uploads.load_uploads(spark, input_dirs, out).result().collect()
    file_stats = {row.file_id.split("inbox/")[1]: row[2:] for row in summary}
    assert file_stats.pop("op/b.csv") == (2, 1, 2, Decimal("2.02"))
    assert [file_stats[name][0] for name in sorted(file_stats)] == list(
        map(len, samples.make_edge_case_rows())
    )
    assert storage.list_names(spark, scratch_dir) == scratch_before
