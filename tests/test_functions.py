"""Tests for column functions against hand-calculated values. Invalid inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.functions import gtin, money, parsing, periods, taxability, text
from levymill.settings import FilingFrequency, Settings
from tests.support import by_hand
from tests.support.frames import collect_by_key, make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over columns ``a`` and ``b`` maps each input to its output."""

    def assert_cases(expression, cases, schema="a string"):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        df = make_df(
            spark, f"n int, {schema}", *[(n, *row) for n, row in enumerate(inputs)]
        )
        results = collect_by_key(df.withColumn("result", expression), "n", "result")
        assert {value: results[n] for n, value in enumerate(cases)} == cases

    return assert_cases


def to_decimal_cases(cases):
    return {value: expected and Decimal(expected) for value, expected in cases.items()}


def test_parse_date_matches_at_start_of_string(check):
    valid = [
        "2025-03-09",
        "\u00a02025-03-09 14:05\t",
        "2025-03-09T23:59:00-06:00",
        "3/9/2025",
    ]
    valid += ["03/09/2025 7:05", "2025-03-09 1/2/2020", "2025-03-09\r\n"]
    invalid = [
        "2025-02-30",
        "2025-3-9",
        "2025",
        "3/9/25",
        "13/1/2025",
        "2025-03-09x",
        "",
        None,
    ]
    invalid += ["2025-03-09\t14:05", "0000-01-01", "x 2025-03-09"]
    check(
        parsing.parse_date("a"),
        dict.fromkeys(valid, date(2025, 3, 9)) | dict.fromkeys(invalid),
    )


def test_parse_decimal_rounds_half_even_at_any_input_precision(check):
    valid = {"1.005": "1.00", "1.015": "1.02", "-1.025": "-1.02", " +.5\u00a0": "0.50"}
    valid |= {"7.": "7.00", "0" * 50 + "2": "2.00", "1.005" + "0" * 50 + "1": "1.01"}
    valid |= {"3.3999999999999999": "3.40", "999999999.995": "1000000000.00"}
    invalid = [
        "$1.50",
        "1,50",
        "NaN",
        "1e2",
        "1000000000",
        ".",
        "-",
        "1.2.3",
        "1 0",
        "",
        None,
    ]
    check(parsing.parse_decimal("a"), to_decimal_cases(valid | dict.fromkeys(invalid)))


def test_parsers_match_python_reference_on_fuzzed_input(check):
    rng, inputs = random.Random(5), set()
    for value in [
        "2024-02-29",
        "1/31/2025 7:05",
        "2025-10-01T1",
        "-1.005",
        "999999999",
        "7",
    ] * 500:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(value))
            replacement = rng.choice(["", *"0159 \t\n\u00a0T/-+.,e"])
            value = (
                value[:position] + replacement + value[position + rng.randint(0, 1) :]
            )
        inputs.add(value)
    check(parsing.parse_date("a"), {value: by_hand.day(value) for value in inputs})
    check(
        parsing.parse_decimal("a"), {value: by_hand.number(value) for value in inputs}
    )
    check(
        parsing.parse_integer("a"), {value: by_hand.integer(value) for value in inputs}
    )


def test_integer_and_timestamp_parsing_is_strict(check):
    check(
        parsing.parse_integer("a"),
        {" -3\t": -3, "+007": 7, "1.0": None, "2147483648": None},
    )
    check(
        parsing.parse_timestamp("a"),
        {
            "2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
            "2025-03-09T02:30:00": None,
        },
    )


def test_tax_rounds_half_even_for_positive_and_negative_amounts(check):
    cases = {
        "1.00": "0.06",
        "-1.00": "-0.06",
        "3.00": "0.20",
        "999999999.00": "64999999.94",
    }
    check(
        money.calculate_tax(F.col("a").cast(money.MONEY), F.lit(Decimal("0.065"))),
        to_decimal_cases(cases),
    )


def test_net_of_tax_applies_only_positive_rates(check):
    cases = {
        ("2.50", "0.081"): "2.31",
        ("-1.50", "0.052"): "-1.43",
        ("0.05", "1"): "0.02",
    }
    cases |= {("1.00", "0"): "1.00", ("1.00", "-1"): "1.00"}
    net_amount = money.net_of_tax(
        F.col("a").cast(money.MONEY), F.col("b").cast(money.RATE)
    )
    check(net_amount, to_decimal_cases(cases), "a string, b string")


def test_title_case_treats_non_letters_as_word_boundaries(check):
    cases = {
        "LOCAL-only": "Local-Only",
        "local  ONLY": "Local  Only",
        "éTÉ 2x": "Été 2X",
    }
    check(text.title_case("a"), cases | {"": "", None: None})


def test_clean_description_normalizes_case_and_whitespace(check):
    cases = {" piña\u00a0\r\n bar\t": "PIÑA BAR", "\n": None, None: None}
    check(text.clean_description("a"), cases)


def test_parse_taxability_matches_keywords(check):
    cases = {"ONLY local": "Local Only", "local only, else exempt": "Local Only"}
    cases |= {"Non-Exempt": "Exempt", "local": "Taxable", None: "Taxable"}
    check(taxability.parse_taxability("a"), cases)


def test_class_category_concatenates_non_blank_parts(check):
    cases = {
        (" candy ", "flour"): "CANDY/FLOUR",
        ("candy", "\t"): "CANDY",
        (None, "hot"): "HOT",
    }
    check(
        taxability.class_category("a", "b"),
        cases | {("", None): None},
        "a string, b string",
    )


def test_gtins_are_padded_and_validated(check):
    cases = {" 12345670 ": True, "036000291452": True, "036000291453": False}
    cases |= dict.fromkeys(["00000000", "1234567", "1" * 15, "1234567x", None])
    check(gtin.has_valid_check_digit(gtin.canonical_gtin("a")), cases)


@pytest.mark.parametrize(
    ("frequency", "label"),
    [("Monthly", "2025_M03"), ("Quarterly", "2025_Q1"), ("Annual", "2025")],
)
def test_period_labels(check, frequency, label):
    check(
        periods.filing_period("a", frequency),
        {date(2025, 3, 31): label, None: None},
        "a date",
    )


def test_local_time_observes_daylight_saving(check):
    cases = {
        datetime(2026, 1, 1, 3): datetime(2025, 12, 31, 20),
        datetime(2025, 7, 1, 6): datetime(2025, 7, 1, 0),
    }
    check(periods.to_local_time("a", "America/Denver"), cases, "a timestamp_ntz")


def test_settings_round_trip_through_json():
    settings = Settings("C:\\Quarterly Orders\\", FilingFrequency.MONTHLY, False, "UTC")
    assert Settings.from_json(settings.to_json()) == settings
    assert Settings.from_json("{}") == Settings()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('{"Filing_Frequency": "Weekly"}', "Weekly"),
        ('{"Timezone": "Mars/Olympus"}', "time zone"),
        ('{"Allow_ZIP_Fallback": "no"}', "true or false"),
        ("[]", "JSON object"),
        ("{", "not valid JSON"),
    ],
)
def test_invalid_settings_are_rejected(content, complaint):
    with pytest.raises(InputError, match=complaint):
        Settings.from_json(content)
