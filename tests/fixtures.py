"""Small hand-made extracts with known results.

All rows are made up for the tests.  They are written as delivered text and
go through cleaning, so every report test also exercises validation, typing
and banding.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from churnlens.sources.schemas import EXTRACT_SCHEMA

SNAPSHOT = dt.datetime(2026, 6, 30, 0, 0, 0)

# Golden fixture: both sides of every band edge, a missing total, a half-cent mean,
# a customer with neither phone nor internet, churned rows the flagship filter drops.
GOLDEN_CSV = """\
customer_id,gender,senior_citizen,tenure,contract,payment_method,phone_service,internet_service,online_security,streaming_tv,streaming_movies,monthly_charges,total_charges,churn
1,Female,0,0,Two year,Transfer,Yes,DSL,Yes,No,No,52.50,,No
2,Male,1,1,Month-to-month,Electronic Check,Yes,Fiber optic,No,Yes,No,70.01,70.01,Yes
3,Male,1,12,Month-to-month,Electronic Check,Yes,Fiber optic,No,Yes,Yes,90.00,1080.00,Yes
4,Female,0,13,Month-to-month,Card,No,DSL,Yes,No,Yes,45.25,588.25,Yes
5,Female,0,24,One year,Card,Yes,No,No,No,No,20.00,480.00,No
6,Male,0,25,One year,Transfer,Yes,Fiber optic,No,Yes,Yes,99.99,2499.75,Yes
7,Female,1,48,One year,Cash,No,DSL,Yes,No,No,35.10,1684.80,No
8,Male,0,49,Two year,Card,Yes,Fiber optic,Yes,Yes,Yes,105.40,5164.60,No
9,Female,0,3,Month-to-month,Cash,Yes,No,No,No,No,19.75,59.25,Yes
10,Male,0,72,Two year,Transfer,Yes,No,No,No,No,24.30,1749.60,No
11,Female,0,6,Month-to-month,Electronic Check,Yes,DSL,No,Yes,No,55.55,333.30,No
12,Male,0,30,Month-to-month,Card,Yes,Fiber optic,No,No,Yes,80.20,2406.00,No
13,Female,1,60,Month-to-month,Electronic Check,Yes,Fiber optic,No,Yes,No,95.00,5700.00,Yes
14,Male,0,18,One year,Cash,No,No,No,No,No,10.00,180.00,No
"""

# Edge fixture: tenure between and outside bands, NULL flags and labels, missing charges.
EDGE_CSV = """\
customer_id,gender,senior_citizen,tenure,contract,payment_method,phone_service,internet_service,online_security,streaming_tv,streaming_movies,monthly_charges,total_charges,churn
1,Female,0,12.5,Month-to-month,Card,Yes,DSL,No,No,No,40.00,500.00,Yes
2,Female,,-1,Month-to-month,Card,Yes,,No,Yes,No,60.00,,Yes
3,Female,2,,Month-to-month,,No,No,No,No,No,10.00,10.00,
4,Male,1,48.5,One year,Cash,Yes,DSL,,No,Yes,30.00,1455.00,No
5,Male,1,5,One year,Cash,Yes,No,No,No,No,,,No
6,Male,0,5,Month-to-month,Card,Yes,Fiber optic,No,No,No,,0.00,Yes
"""


def _blank_to_none(value: str):
    return None if value == "" else value


def extract_rows(text: str, churn_override: str | None = None) -> list[tuple]:
    """Extract rows (in extract column order) from a fixture CSV."""
    rows = []
    for i, rec in enumerate(csv.DictReader(io.StringIO(text))):
        rec = {k: _blank_to_none(v) for k, v in rec.items()}
        values = {
            "subscriber_id": int(rec["customer_id"]),
            "customer_code": f"C{int(rec['customer_id']):04d}",
            "account_id": None,
            "senior_citizen": None if rec["senior_citizen"] is None else int(rec["senior_citizen"]),
            "extracted_at": SNAPSHOT + dt.timedelta(seconds=i),
            "churn": churn_override if churn_override is not None else rec.get("churn"),
        }
        row = []
        for field in EXTRACT_SCHEMA.fields:
            if field.name in values:
                row.append(values[field.name])
            else:
                row.append(rec.get(field.name))
        rows.append(tuple(row))
    return rows


def extract_frame(spark, text: str, churn_override: str | None = None):
    """A raw extract DataFrame from a fixture CSV."""
    return spark.createDataFrame(extract_rows(text, churn_override), EXTRACT_SCHEMA)


def expected(text: str) -> list[tuple[str, ...]]:
    """Rows of an expected-result CSV block, as text."""
    lines = [ln for ln in text.strip().splitlines()]
    return [tuple(ln.split(",")) for ln in lines[1:]]


def as_text(rows, columns: list[str]) -> list[tuple[str, ...]]:
    """Selected columns of collected rows rendered like the expected CSV blocks."""
    out = []
    for r in rows:
        out.append(tuple("NULL" if r[c] is None else str(r[c]) for c in columns))
    return out
