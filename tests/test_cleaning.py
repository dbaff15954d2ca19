"""Validation, typing and quarantine of delivered text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.functions.text import PLAIN_NUMERAL
from churnlens.plans.cleaning import clean_subscribers, quarantine_invalid_subscribers
from churnlens.sources.schemas import EXTRACT_SCHEMA
from fixtures import extract_rows, GOLDEN_CSV


def _one_row(spark, **values):
    base = list(extract_rows(GOLDEN_CSV)[1])
    names = [f.name for f in EXTRACT_SCHEMA.fields]
    for k, v in values.items():
        base[names.index(k)] = v
    return spark.createDataFrame([tuple(base)], EXTRACT_SCHEMA)


def test_total_charges_text_is_trimmed_typed_and_filled(spark):
    cases = {"29.85": "29.85", " 1.5 ": "1.50", "1.005": "1.01", "": "0.00", " ": "0.00",
             None: "0.00", "-2.5": "-2.50", ".5": "0.50", "+7": "7.00"}
    for text, want in cases.items():
        row = clean_subscribers(_one_row(spark, total_charges=text)).first()
        assert str(row["total_charges"]) == want, text


def test_malformed_numbers_are_quarantined_with_the_first_failing_column(spark):
    cases = [({"tenure": "N/A"}, "tenure"), ({"tenure": "1O"}, "tenure"),
             ({"monthly_charges": "$49.90"}, "monthly_charges"),
             ({"monthly_charges": "45,10"}, "monthly_charges"),
             ({"total_charges": "NaN"}, "total_charges"),
             ({"total_charges": "#VALUE!"}, "total_charges"),
             ({"tenure": "unknown", "total_charges": "abc"}, "tenure")]
    for values, reason in cases:
        raw = _one_row(spark, **values)
        assert clean_subscribers(raw).count() == 0, values
        rejected = quarantine_invalid_subscribers(raw).collect()
        assert [r["reject_reason"] for r in rejected] == [reason], values
        for k, v in values.items():
            assert rejected[0][k] == v


def test_valid_odd_numbers_pass(spark):
    raw = _one_row(spark, tenure=" 7 ", monthly_charges="70.355", total_charges="  ")
    row = clean_subscribers(raw).first()
    assert row["tenure"] == 7.0
    assert str(row["monthly_charges"]) == "70.36"
    assert row["tenure_segment"] == "New (Less than 1 year)"


def test_text_is_trimmed_and_churn_folded(spark):
    raw = _one_row(spark, contract=" One year ", churn=" yES ", payment_method="  ", gender="")
    row = clean_subscribers(raw).first()
    assert row["contract"] == "One year"
    assert row["churn"] == "Yes"
    assert row["payment_method"] is None
    assert row["gender"] is None
    raw = _one_row(spark, churn=" maybe ")
    assert clean_subscribers(raw).first()["churn"] == "maybe"


def test_cleaned_and_quarantined_rows_cover_the_extract_once(spark, odd):
    from churnlens.sources.tables import read_extract

    extract = read_extract(spark, odd)
    clean = clean_subscribers(extract)
    rejected = quarantine_invalid_subscribers(extract)
    assert clean.count() + rejected.count() == extract.count()


def test_cleaning_is_idempotent_on_its_own_output(spark, sf0001):
    from churnlens.sources.tables import read_extract

    once = clean_subscribers(read_extract(spark, sf0001))
    as_text = once.select(*[once[f.name].cast(f.dataType) if f.dataType.simpleString() != "string"
                            else once[f.name] for f in EXTRACT_SCHEMA.fields])
    typed_back = as_text.select(*[as_text[f.name].cast(f.dataType) for f in EXTRACT_SCHEMA.fields])
    twice = clean_subscribers(typed_back)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


_NUMERAL = re.compile(PLAIN_NUMERAL)


def _reference_numeral(text: str) -> bool:
    """A plain numeral by a direct reading of the rule, for comparison."""
    body = text[1:] if text[:1] in "+-" else text
    if not body:
        return False
    whole, dot, frac = body.partition(".")
    if dot:
        return (whole.isascii() and frac.isascii() and (whole == "" or whole.isdigit())
                and frac.isdigit())
    return whole.isascii() and whole.isdigit()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="0123456789+-.,$ eEaN", max_size=8))
def test_numeral_pattern_matches_the_rule(text):
    assert bool(_NUMERAL.match(text)) == _reference_numeral(text)


@settings(max_examples=60, deadline=None)
@given(st.decimals(min_value=-99999, max_value=99999, places=3, allow_nan=False))
def test_charges_round_half_up_to_cents(spark, value):
    text = f"{value:f}"
    row = clean_subscribers(_one_row(spark, monthly_charges=text)).first()
    want = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert row["monthly_charges"] == want
