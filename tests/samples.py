"""Small test datasets. All beneficiaries, providers and deliberately malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from claimsieve import schema
from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.schema import LABEL, TABLE_SCHEMAS, TableSchema
from claimsieve.sources.csv_delivery import CsvPaths
from claimsieve.sources.tables import ClaimTables

Rows = Sequence[Mapping[str, Any]]

_ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.DATE: pa.date32(),
    schema.WHOLE: pa.int32(),
    schema.MONEY: pa.int64(),
}

MALFORMED_FILES = [
    (
        "op",
        [
            "\N{ZERO WIDTH NO-BREAK SPACE}ClaimID,BeneID,Provider,ClaimStartDt,"
            "InscClaimAmtReimbursed,Provider,AdmissionDt,ClmDiagnosisCode_1\r",
            "U1,B1,P1,2024-2-29,10.005,ignored,not a date,0123\r",
            "U2,B1,P1,2023-02-29,1",
            "U3,B1,P1,2024-13-01,x",
            "U4,B1,P1, 2024-01-01,1",
            "U5,B1,P1,2024-01-01,1e3",
            'U6,B1,P1,2024-01-01,"1,000"',
            "U7,B1,P1,2024-01-01,9999999999999999.995",
            "U8,B1,P1,2024-01-01,-0.005,,, 1.5e2 ",
            "",
            "\r",
            'U9,B1,P"1',
            '"U10"x,B1,P1',
            '"U11,B1,P1',
            "U12,B1,P1,,,,,,",
            '"NA","","P ""1"", Ü",,+7,,,1e999',
            "U13,B1,P1,,,,,1d",
            'U14,B1,P1,,,,,"' + 'long, ""quoted"" ' * 2_000 + '"',
        ],
    ),
    (
        "bene",
        ["BeneID,Gender,Race", "B90,2.0,1", "B91,2.5,1", "B92,1,2147483648", "B93"],
    ),
    ("ip", ["ClaimID,BeneID", "U20,B1"]),
    ("ip", ['"ClaimID,BeneID,Provider', "U21,B1,P1"]),
    ("tgt", ["", "P1,Yes"]),
    ("tgt", [None, "P1,Yes"]),
    ("tgt", ["Provider,Unheard of"]),
]


def make_arrow_table(
    table_schema: TableSchema, rows: Rows, **extra_types: pa.DataType
) -> pa.Table:
    """Build an Arrow input table from rows, filling missing columns with null."""
    types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in table_schema.columns.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema({**types, **extra_types}))


def make_claim_tables(spark: SparkSession, *rows: Rows) -> ClaimTables:
    """Build `ClaimTables` from beneficiary, inpatient, outpatient and, optionally, label rows."""
    return ClaimTables.of(
        *(spark.createDataFrame(make_arrow_table(*t)) for t in zip(TABLE_SCHEMAS, rows))
    )


def make_feature_table(
    spark: SparkSession, values: np.ndarray, labels: Iterable[int]
) -> FeatureTable:
    """Build a feature table with one provider per matrix row."""
    columns = {
        "Provider": [f"P{i:05d}" for i in range(len(values))],
        LABEL: pa.array(map(int, labels), pa.int32()),
        FEATURES: values.astype(float).tolist(),
    }
    feature_names = tuple(f"x{i}" for i in range(values.shape[1]))
    return FeatureTable(spark.createDataFrame(pa.table(columns)), feature_names)


def make_edge_case_rows() -> list[list[dict[str, Any]]]:
    """Generate rows for the four input tables, with nulls, duplicates, dirty strings and a hot provider key."""
    rng = random.Random(7)

    def value_or_null(value: Any, keep_probability: float = 0.9) -> Any:
        return value if rng.random() < keep_probability else None

    def random_date(year: int, span_days: int) -> date:
        return date(year, 1, 1) + timedelta(rng.randrange(span_days))

    def random_key(prefix: str, count: int) -> str | None:
        dirty_keys = ["", f"{prefix}1 ", f"{prefix.lower()}1", f"{prefix}É"]
        return value_or_null(
            rng.choice(
                [f"{prefix}{n}" for n in [*range(count), *[1] * count]] + dirty_keys
            )
        )

    def random_physician_id() -> str:
        return f"D{rng.randrange(4) * rng.randrange(300)}"

    def make_beneficiary(bene_id: str | None) -> dict[str, Any]:
        return {
            "BeneID": bene_id,
            "DOB": value_or_null(random_date(1930, 9_000)),
            "DOD": value_or_null(date(2024, rng.randint(1, 12), 1), 0.3),
            "Gender": value_or_null(rng.choice([0, 1, 2])),
            "Race": value_or_null(rng.randint(1, 5)),
            "RenalDiseaseIndicator": value_or_null(rng.choice(["Y", "0", "y", "Y "])),
            **{
                name: value_or_null(rng.randint(1, 2))
                for name in schema.CHRONIC_CONDITIONS
            },
            **{
                name: value_or_null(rng.randint(-50, 900))
                for name in schema.ANNUAL_AMOUNTS
            },
        }

    def make_claim(table_schema: TableSchema) -> dict[str, Any]:
        codes = ["123", "0123", "", "NA", " 12 ", 'a "note", in Ünicode 😀']
        generators = {
            schema.TEXT: lambda: value_or_null(rng.choice(codes), 0.6),
            schema.DATE: lambda: value_or_null(random_date(2024, 400)),
            schema.MONEY: lambda: value_or_null(rng.randint(-300, 900)),
        }
        return {
            **{
                name: generators[data_type]()
                for name, data_type in table_schema.columns.items()
            },
            **{
                role: value_or_null(random_physician_id(), 0.3)
                for role in schema.PHYSICIAN_ROLES
            },
            "ClaimID": value_or_null(f"C{rng.randrange(200)}"),
            "BeneID": random_key("B", 24),
            "Provider": random_key("P", 30),
            "ReceivedAt": datetime(2024, 3, 10, 2, 30)
            + timedelta(120 * rng.randrange(4)),
        }

    label_values = ["Yes", "Yes", "No", "No", "No", "yes", "Yes ", None]
    bene_ids = [*(f"B{n}" for n in range(22)), "B1", "B2", "", None, None]
    provider_ids = [
        *(f"P{n}" for n in range(27)),
        "P1",
        "P1",
        "P2",
        "P3",
        "P99",
        "",
        "PÉ",
        None,
        None,
    ]
    tables = [
        [make_beneficiary(bene_id) for bene_id in bene_ids],
        [make_claim(schema.INPATIENT) for _ in range(80)],
        [make_claim(schema.OUTPATIENT) for _ in range(220)],
        [
            {"Provider": provider, LABEL: rng.choice(label_values)}
            for provider in provider_ids
        ],
    ]
    tables[-1] += [{"Provider": "P1", LABEL: "Yes"}, {"Provider": "P1", LABEL: "No"}]
    return [rows + rng.sample(rows, 5) for rows in tables]


def make_edge_case_arrow_tables() -> dict[str, pa.Table]:
    """Return the rows from `make_edge_case_rows` as Arrow tables, keyed by table name."""
    extra_types = {"ReceivedAt": pa.timestamp("us")}
    return {
        table_schema.name: make_arrow_table(
            table_schema,
            rows,
            **(extra_types if "ClaimID" in table_schema.keys else {}),
        )
        for table_schema, rows in zip(TABLE_SCHEMAS, make_edge_case_rows())
    }


def to_csv_lines(table_schema: TableSchema, rows: Rows) -> list[str]:
    """Serialize rows to CSV lines, with the columns in reverse order."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(table_schema.columns)[::-1], extrasaction="ignore"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().splitlines()


def write_csv_delivery(output_dir: Path) -> CsvPaths:
    """Write the rows from `make_edge_case_rows` as one CSV per file kind, each in its own directory."""
    for table_schema, rows in zip(TABLE_SCHEMAS, make_edge_case_rows()):
        (output_dir / table_schema.kind).mkdir(parents=True)
        (output_dir / table_schema.kind / "a.csv").write_text(
            "\n".join(to_csv_lines(table_schema, rows)), "utf-8"
        )
    return CsvPaths(
        *(str(output_dir / table_schema.kind) for table_schema in TABLE_SCHEMAS)
    )


def make_lines_table(files: Sequence[tuple[str, Sequence[str | None]]]) -> pa.Table:
    """Build a table with one row per line of each file. None marks a missing line."""
    return pa.Table.from_pylist(
        [
            {
                "file_id": file_id,
                "file_kind": kind,
                "line_no": line_no,
                "line_text": line,
            }
            for file_id, (kind, lines) in enumerate(files, 1)
            for line_no, line in enumerate(lines, 1)
            if line is not None
        ]
    )


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a complete data directory of edge-case Parquet tables."""
    files = [
        (table_schema.kind, to_csv_lines(table_schema, rows))
        for table_schema, rows in zip(TABLE_SCHEMAS, make_edge_case_rows())
    ]
    rules = [
        ("Volume", "claims", 4),
        ("amount", "reimbursed", 1_000),
        ("amount_copy", "reimbursed", 1_000),
        ("days", "claim_days", -1),
        ("nobody", "admissions", 10**15),
        ("stays", "stay_days", 0),
        ("no_measure", None, 1),
        ("no_threshold", "deductible", None),
        ("unknown", "Claims", 1),
    ]
    tables = {
        **make_edge_case_arrow_tables(),
        "upload_lines": make_lines_table(MALFORMED_FILES + files),
        "rule_models": pa.table(
            list(map(list, zip(*rules))), ["Model", "Measure", "Threshold"]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
