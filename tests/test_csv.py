"""Test CSV reading and writing. All malformed input is synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsieve.functions.text import number_or_zero, split_fields
from claimsieve.schema import MissingColumnError, extend_schemas
from claimsieve.sources.csv_audit import coerce_numbers
from claimsieve.sources.csv_delivery import Delivery, RejectedLinesError, ingest_claims
from tests.samples import MALFORMED_FILES, make_lines_table
from tests.support import settings

records = st.lists(
    st.lists(st.text('a ,"\\é😀\t'), min_size=2), min_size=1, max_size=50
)


@pytest.fixture(scope="module")
def faulty_lines(spark):
    return spark.createDataFrame(make_lines_table(MALFORMED_FILES))


@pytest.fixture(scope="module")
def delivery(faulty_lines):
    return Delivery.parse(faulty_lines)


@given(rows=records, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
@hypothesis_settings(max_examples=25, deadline=None, database=None)
def test_split_fields_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines_df = spark.createDataFrame(pa.table({"line": buffer.getvalue().splitlines()}))
    assert [
        row[0] for row in lines_df.select(split_fields(F.col("line"))).collect()
    ] == rows


def test_malformed_lines_get_first_matching_rejection_reason(delivery):
    ids_by_reason = {}
    for row in sorted(delivery.rejected().collect()):
        ids_by_reason.setdefault(row.reason, []).append(row.line_text.split(",")[0])
    assert ids_by_reason == {
        "bad_date": ["U2", "U3", "U4"],
        "bad_number": ["U5", "U6", "U7", "B91", "B92"],
        "bad_quoting": ["U9", '"U10"x', '"U11'],
        "too_many_fields": ["U12"],
        "missing_column": ["U20", "U21", "P1", "P1"],
    }


def test_fields_map_by_header_name_and_preserve_text(delivery):
    first, negative, quoted, _, long = delivery.claims().orderBy("line_no").collect()
    assert (first.Provider, first.ClmDiagnosisCode_1, first.AdmissionDt) == (
        "P1",
        "0123",
        None,
    )
    assert first.ClaimStartDt == date(2024, 2, 29)
    assert first.InscClaimAmtReimbursed == Decimal("10.01")
    assert negative.InscClaimAmtReimbursed == Decimal("-0.01")
    assert (quoted.ClaimID, quoted.BeneID, quoted.Provider) == (None, None, 'P "1", Ü')
    assert long.ClmDiagnosisCode_1 == 'long, "quoted" ' * 2_000


def test_strict_mode_raises_after_quarantining_rejected_lines(
    spark, delivery, tmp_path
):
    with pytest.raises(RejectedLinesError, match=r"Line 3 of file 1 .*bad_date"):
        delivery.quarantine(str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path)).count() == delivery.rejected().count()


def test_extended_schema_loads_extra_columns(spark):
    lines_df = spark.createDataFrame(
        make_lines_table([("bene", ["Falls,BeneID", "3.5,B1", "x,B2"])])
    )
    delivery = Delivery.parse(lines_df, extend_schemas({"bene": ["Falls"]}))
    assert delivery.tables().beneficiary.select("BeneID", "Falls").collect() == [
        ("B1", 3.5)
    ]
    assert delivery.rejected().first().reason == "bad_number"
    with pytest.raises(ValueError, match="no file kind persons"):
        extend_schemas({"persons": ["Falls"]})


def test_claim_files_are_ingested_with_lineage(spark, tmp_path):
    (tmp_path / "ip.csv").write_text(
        "Provider,BeneID,ClaimID\nP1,B1,C1\nP1,B1,C2,surplus\n"
    )
    (tmp_path / "op.csv").write_text("ClaimID,BeneID,Provider\n\nC3,B2,P2", "utf-8-sig")
    claims = ingest_claims(
        spark, f"{tmp_path}/ip.csv", f"{tmp_path}/op.csv", f"{tmp_path}/out"
    )
    assert sorted(claims.select("ClaimID", "Admitted", "line_no").collect()) == [
        ("C1", 1, 2),
        ("C3", 0, 3),
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/out/rejected_lines").collect()
    assert rejected.file_id.endswith("ip.csv") and rejected.line_no == 3


def test_number_or_zero_parses_numbers_and_defaults_to_zero(spark):
    valid = {"12": 12, " -1.5e2 ": -150, "0123": 123, ".5": 0.5, "+5.": 5}
    invalid = [
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "1,000",
        "$5",
        "1d",
        "0x1p3",
        "1\n",
        "",
        None,
    ]
    df = spark.createDataFrame(pa.table({"text": [*valid, *invalid]}))
    actual = dict(df.select("text", number_or_zero(F.col("text"))).collect())
    assert actual == {**valid, **dict.fromkeys(invalid, 0)}


def test_all_files_missing_provider_column_are_reported_and_rejected(
    spark, caplog, tmp_path
):
    files = MALFORMED_FILES + 23 * [("ip", ["ClaimID", "C1"])]
    lines_df = spark.createDataFrame(make_lines_table(files)).filter(
        "file_kind IN ('ip', 'op')"
    )
    coerced_df = coerce_numbers(lines_df, ["ClaimID"], str(tmp_path))
    assert coerced_df.select("file_id").distinct().collect() == [(1,)]
    assert "Refused 25 files" in caplog.text
    rejected_files = spark.read.parquet(str(tmp_path)).collect()
    assert sorted(row.file_id for row in rejected_files) == [3, 4, *range(8, 31)]
    with pytest.raises(MissingColumnError, match="Provider"):
        coerce_numbers(lines_df.filter("file_kind = 'ip'"), ["ClaimID"], str(tmp_path))
