"""A full set of synthetic test tables covering the edge cases that their key constraints allow.

The keys are skewed: one patient, one hospital, one stay and one billing group each account for a
third of the rows that reference that entity type. Every optional column is sometimes null. The
feeds cover five days. An invalid value causes day two's stays to be rejected, which orphans day
three's diagnoses. Day four contains only one invalid patient record.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.records import diagnosis, feed_line, patient, stay
from wardbook.schema import TABLES, TableSpec

TEXTS = [
    "plain",
    " padded ",
    "a, b",
    'say "ah"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "#hash",
    "nul\0",
    "\N{NO-BREAK SPACE}é\N{HOSPITAL}",
    " ",
    "",
]
CODES = [
    "I50.9",
    " i50.1 ",
    "I10",
    "E11.9",
    "J18.9",
    "N18.3",
    "T14",
    "U07",
    "\tZ79",
    "9",
    " ",
    "",
]

_MONEY = ["0", "-12.50", "0.01", "75", "100", "125.01", "4321.09", "60000", "100000"]
_VALUES = {
    "hospital_name": TEXTS[:-1],
    "state": ["MA", "ma", "MA", "NY", "n "],
    "city": TEXTS,
    "bed_count": [-1, 0, 3, 99, 100, 300, 600],
    "hospital_type": ["Acute Care", "SUBACUTE", "acute", "Specialty", ""],
    "teaching_flag": [True, False],
    "age": [0, 17, 18, 44, 45, 64, 65, 75, 120],
    "gender": ["M", "F", "U"],
    "race": ["white", "BLACK/other", "éLAN 2nd", "two  spaces ", ""],
    "insurance_type": ["VA", "private", "self-PAY", "veteran's", "Medicare"],
    "zip_code": ["00501", "02139-4307", ""],
    "admission_type": ["emergency", "Elective", "URGENT", "walk-in"],
    "primary_diagnosis_code": CODES,
    "primary_diagnosis_desc": TEXTS,
    "los_days": [-40, 0, 1, 2, 3, 4, 7, 8, 14, 15, 30, 100_000],
    "readmitted_30_days": [True, False, False],
    "discharge_disposition": [
        "Home",
        "HOME",
        "snf",
        "SNF ",
        "rehab",
        "home health",
        "Transfer",
    ],
    "total_charges": [*_MONEY, "9999999999.99"],
    "icu_hours": [0, 0, 0, -1, 5, 72, 2**31 - 1],
    "icd_code": CODES[:-1],
    "icd_description": TEXTS,
    "diagnosis_rank": [2, 3, 3],
    "diagnosis_type": ["Secondary"],
    "drg_code": ["470", "470", "047", "871", " 470", ""],
    "drg_description": ["Joint", "Joint", "Joint", "joint, major"],
    "total_discharges": [-5, 0, 49, 50, 199, 200],
    "avg_covered_charges": [*_MONEY, "99999999.99"],
    "avg_total_payments": _MONEY,
    "avg_medicare_payments": _MONEY,
    "year": [2020, 2022, 2022, 2023],
}
_STORED_ROWS = {
    "hospitals": 14,
    "patients": 110,
    "admissions": 600,
    "diagnoses": 1500,
    "medicare_costs": 150,
}
_DAYS = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-05"]
_BOOLEAN_STRINGS = [
    "True",
    "false",
    " YES ",
    "1",
    "t",
    "\N{NO-BREAK SPACE}true",
    "",
    None,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for the stored tables, their feeds and the load log, keyed by table name."""
    rng = Random(seed)
    rows_by_table = {}
    for name, spec in TABLES.items():
        rows_by_table[name] = [
            _stored(rng, spec, index) for index in range(_STORED_ROWS[name])
        ]
        rows_by_table[spec.feed] = _random_feed(rng, spec)
    rows_by_table["patients"][0]["age"] = 70
    rows_by_table["patients"][1].update(age=121, gender="f")
    rows_by_table["admissions"] += [
        stay("patients0", patient_id=None),
        stay("orphan", patient_id="nobody", hospital_id="nowhere"),
        *(
            stay(f"twin{n}", "2022-06-07", "2022-06-07", patient_id="nobody")
            for n in range(2)
        ),
    ]
    null_foreign_keys = {"patient_id": None, "hospital_id": None}
    rows_by_table["admission_feed"] += [
        feed_line(9001, stay("refused", **null_foreign_keys), _DAYS[1]),
        feed_line(
            9002,
            stay("", "2023-02-29", los_days="3 days", patient_id="nobody"),
            _DAYS[1],
        ),
    ]
    rows_by_table["diagnosis_feed"].append(
        feed_line(9001, diagnosis("too late", "refused"), _DAYS[2])
    )
    rows_by_table["patient_feed"].append(
        feed_line(9001, patient(age=121, gender="f"), "2024-03-04")
    )
    rows_by_table["load_runs"] = [
        {"run_id": 3, "status": "running", "start_time": "2024-02-28 06:00:00.250"},
        {
            "run_id": 8,
            "status": "failed",
            "end_time": "2024-02-29 06:10:00",
            "error_message": "",
        },
    ]
    return rows_by_table


def _make_key(table: str, index: int) -> str:
    return f"{table[:8]}{index}"


def _random_record(rng: Random, spec: TableSpec, index: int) -> dict:
    record = {}
    for field in spec.fields:
        if field.parent:
            parent_index = (
                0 if rng.random() < 1 / 3 else rng.randrange(_STORED_ROWS[field.parent])
            )
            value = _make_key(field.parent, parent_index)
        elif field.name == spec.key:
            value = _make_key(spec.name, index)
        elif field.name == "admit_date":
            start = rng.choice(
                [date(2021, 12, 10), date(2022, 5, 20), date(2023, 3, 1)]
            )
            value = start + timedelta(
                rng.choice([18, rng.randrange(70), rng.randrange(70)])
            )
        elif field.name == "discharge_date":
            value = record["admit_date"] + timedelta(
                rng.choice([-1, 0, 0, 1, 1, 2, 3, 5, 40])
            )
        else:
            value = rng.choice(_VALUES[field.name])
        record[field.name] = value if field.required or rng.random() > 0.08 else None
    return record


def _stored(rng: Random, spec: TableSpec, index: int) -> dict:
    loaded_at = datetime(2023, 9, 1) + timedelta(
        10 * rng.randrange(12), rng.randrange(2)
    )
    return {
        **_random_record(rng, spec, index),
        "loaded_at": loaded_at if index % 20 != 19 else None,
    }


def _random_feed(rng: Random, spec: TableSpec) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(1000), 90):
        # Sample around the end of the stored key range to get existing, new and duplicate keys.
        record = _random_record(
            rng, spec, _STORED_ROWS[spec.name] + rng.randrange(-10, 20)
        )
        for name in record.keys() & {"teaching_flag", "readmitted_30_days"}:
            record[name] = rng.choice(_BOOLEAN_STRINGS)
        lines += [feed_line(line_id, record, rng.choice(_DAYS))] * rng.choice(
            [1, 1, 1, 3]
        )
    rng.shuffle(lines)
    return lines
