"""Test column expressions against hand-computed values and Python reference implementations."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.records import collect_values
from wardbook.common.frames import create_small_df
from wardbook.functions import cells, exact, labels, risk, text
from wardbook.schema import BOOLEAN, DATE, INTEGER, LONG, TEXT, Field, struct

MONEY = DecimalType(12, 2)


def assert_maps(spark, expression, cases, data_type=TEXT):
    """Assert that ``expression`` maps each key of ``cases``, given as column ``x``, to its value."""
    df = create_small_df(spark, [(value,) for value in cases], struct(x=data_type))
    actual = collect_values(df.select(expression.alias("y")), "y")
    assert dict(zip(cases, actual, strict=True)) == cases


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_title_case_capitalises_after_any_separator(spark):
    cases = {
        "self-pay": "Self-Pay",
        "SNF": "Snf",
        "home  HEALTH ": "Home  Health ",
        "Home Health": "Home Health",
        "HomeHealth": "Homehealth",
        "veteran's": "Veteran'S",
        "a/b - c_d": "A/B - C_D",
        "2ND plan b2b": "2nd Plan B2b",
        "éLAN\tÖ": "Élan\tÖ",
        "$1 \\a": "$1 \\A",
        "Home\n": "Home\n",
        "": "",
        None: None,
    }
    assert_maps(spark, F.expr(text.title_case("x")), cases)


def test_title_case_matches_python_reference(spark):
    def to_title_case(value):
        word_starts = [True, *(not character.isalnum() for character in value)]
        return "".join(
            c.upper() if is_start else c.lower()
            for c, is_start in zip(value, word_starts)
        )

    alphabet = "aBé7 -'ßǆǅ_|"
    values = [
        "".join(letters)
        for size in range(5)
        for letters in product(alphabet, repeat=size)
    ]
    assert_maps(
        spark,
        F.expr(text.title_case("x")),
        {value: to_title_case(value) for value in values},
    )


def test_normalise_code_uppercases_and_trims_only_spaces(spark):
    cases = {" i50.9 ": "I50.9", "\ti10": "\tI10", "  ": "", None: None}
    assert_maps(spark, F.expr(text.normalise_code("x")), cases)


@pytest.mark.parametrize(
    ("bands", "members"),
    [
        (
            labels.HOSPITAL_SIZE,
            {
                "Small": [99],
                "Medium": [100, 299],
                "Large": [300, 599],
                "Extra-Large": [600, None],
            },
        ),
        (
            labels.AGE_GROUP,
            {
                "Pediatric": [17],
                "Adult": [18, 44],
                "Middle-Aged": [45, 64],
                "Senior": [65, 74],
                "Elderly": [75],
            },
        ),
        (
            labels.STAY_LENGTH,
            {
                "0-1 days": [-3, 1],
                "2-3 days": [2, 3],
                "4-7 days": [4, 7],
                "8-14 days": [8, 14],
                "15+ days": [15, None],
            },
        ),
        (
            labels.VOLUME_TIER,
            {"Low Volume": [49], "Mid Volume": [50, 199], "High Volume": [200, None]},
        ),
    ],
)
def test_band_boundaries(spark, bands, members):
    cases = {value: label for label, values in members.items() for value in values}
    assert_maps(spark, F.expr(bands.of("x")), cases, INTEGER)


def test_maps_icd_codes_to_chapters(spark):
    cases = {
        "I50.9": "Circulatory System",
        "T14": "Injury & Trauma",
        "U07.1": "Other",
        "": "Other",
    }
    assert_maps(spark, F.expr(labels.icd_chapter("x")), cases)


def test_rate_rounds_half_up(spark):
    flags_df = spark.range(170).selectExpr("if(id < 160, id < 23, NULL) AS flag")
    assert collect_values(flags_df.select(exact.rate("flag"))) == [(14.38,)]


def test_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(10_001).selectExpr("if(id = 0, 50.00, 0.00) AS amount")
    assert collect_values(amounts_df.select(exact.mean("amount"))) == [(0.0,)]


def test_ratio_and_percent_match_exact_fractions(spark):
    pairs = list(product(range(-60, 61), [-16, -3, 0, 1, 7, 8, 40, 160, 200]))
    pairs += [(2**63 - 1, 3 * 10**17), (-(10**18) - 5, 10**9)]
    df = create_small_df(spark, pairs, struct(n=LONG, d=LONG))
    actual = df.select(
        exact.ratio("n", "d", places=1), exact.percent("n", "d")
    ).collect()
    assert actual == [
        (
            (round_half_up(Fraction(n, d), 1), round_half_up(Fraction(100 * n, d), 2))
            if d
            else (None, None)
        )
        for n, d in pairs
    ]


def test_ratio_is_exact_for_totals_exceeding_64_bits(spark):
    rng = Random(1)
    pairs = [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-2),
            rng.randrange(10**11),
        )
        for digits in range(10, 27)
    ]
    df = create_small_df(spark, pairs, struct(total=DecimalType(38, 2), count=LONG))
    actual = df.select(exact.ratio("total", "count")).collect()
    assert actual == [
        (round_half_up(Fraction(total) / count, 2),) for total, count in pairs
    ]


def test_series_formulas_match_brute_force(spark):
    series = list(product([None, *range(-95, 1100, 15), 200, 500, 1000], [1, 2, 3, 50]))
    result_df = create_small_df(
        spark, series, struct(first=LONG, length=LONG)
    ).selectExpr(
        risk.series_shortfall("first", "length"),
        risk.series_peak("first", "length"),
        risk.series_below("first", "length", 20),
        risk.series_below("first", "length", 50),
    )
    for (first, length), row in zip(series, result_df.collect(), strict=True):
        terms = [
            1000 if first is None else min(1000, first + 30 * n) for n in range(length)
        ]
        counts_below = [
            sum(term < threshold for term in terms) for threshold in (200, 500)
        ]
        assert row == (1000 * length - sum(terms), max(terms), *counts_below)


def test_only_true_yes_and_1_parse_as_true(spark):
    true_values = ["True", " YES ", "1", "\N{NO-BREAK SPACE}true\t\n"]
    false_values = ["t", "y", "01", "yes!", "false", "", None]
    cases = dict.fromkeys(true_values, True) | dict.fromkeys(false_values, False)
    assert_maps(spark, F.expr(cells.value(Field("x", BOOLEAN))), cases)


@pytest.mark.parametrize(
    ("kind", "values", "malformed", "overflowing"),
    [
        (
            INTEGER,
            {" 12 ": 12, "+3": 3, "0" * 50 + "7": 7, "-2147483648": -(2**31)},
            [
                "1.0",
                "1e3",
                "1,000",
                "\t1",
                "1\n",
                "+",
                " ",
                "\N{ARABIC-INDIC DIGIT ONE}",
            ],
            ["2147483648", "9" * 60],
        ),
        (
            MONEY,
            {
                "1.005": 1.01,
                "-1.005": -1.01,
                " .5 ": 0.5,
                "+5.": 5,
                "0.004" + "9" * 60: 0,
            },
            ["1e3", "$5", "1.2.3", ".", "NaN"],
            ["9999999999.995", "1" + "0" * 60],
        ),
        (
            DATE,
            {"2024-02-29": "2024-02-29", "0001-01-01": "0001-01-01"},
            [
                "2023-02-29",
                "0000-01-01",
                "2022",
                "2022-1-1",
                " 2022-01-01",
                "2022-01-01T00",
            ],
            [],
        ),
    ],
)
def test_parsing_rejects_malformed_and_overflowing_values(
    spark, kind, values, malformed, overflowing
):
    field, blanks = Field("x", kind), ["", None]
    null_cases = dict.fromkeys([*malformed, *overflowing, *blanks])
    assert_maps(spark, F.expr(cells.value(field)), values | null_cases)
    errors = dict.fromkeys(malformed, "malformed") | dict.fromkeys(
        overflowing, "overflow"
    )
    assert_maps(
        spark, F.expr(cells.misfit(field)), dict.fromkeys([*values, *blanks]) | errors
    )


def test_width_counts_code_points(spark):
    cases = {"é\N{HOSPITAL}": None, "ab ": "too_long"}
    assert_maps(spark, F.expr(cells.misfit(Field("x", width=2))), cases)
