"""Stored table definitions: columns, types and the constraints enforced on load."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
RATE = DecimalType(18, 2)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)

VALID_AGES = (0, 120)


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns`` as nullable fields."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


@dataclass(frozen=True)
class Field:
    """A source column of a stored table, with its type and constraints."""

    name: str
    type: DataType = TEXT
    width: int | None = None
    required: bool = False
    default: bool | int | None = None
    parent: str | None = None
    bounds: tuple[int, int] | None = None
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. Its first field is the business key."""

    name: str
    feed: str
    min_rows: int
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        """The foreign key fields."""
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[TableSpec]:
        """The tables referenced by this table's foreign keys."""
        return [TABLES[field.parent] for field in self.references]

    @property
    def delivered_schema(self) -> StructType:
        """The typed schema of the source columns."""
        return struct(**{field.name: field.type for field in self.fields})

    @property
    def schema(self) -> StructType:
        """The source columns plus ``loaded_at``, the time the row was first loaded."""
        return struct(self.delivered_schema, loaded_at=TIMESTAMP)

    @property
    def feed_schema(self) -> StructType:
        """The raw feed schema: line ID and batch date, then every source column as a string."""
        return struct(
            line_id=LONG, batch_date=DATE, **dict.fromkeys(self.columns, TEXT)
        )

    def supplied_by(self, header: Collection[str]) -> TableSpec:
        """Return a copy with only the fields that are required or present in ``header``."""
        selected_fields = tuple(
            field for field in self.fields if field.required or field.name in header
        )
        return replace(self, fields=selected_fields)


HOSPITALS = TableSpec(
    "hospitals",
    feed="hospital_feed",
    min_rows=10,
    fields=(
        Field("hospital_id", width=10, required=True),
        Field("hospital_name", width=200, required=True),
        Field("state", width=2, required=True),
        Field("city", width=100),
        Field("bed_count", INTEGER),
        Field("hospital_type", width=50),
        Field("teaching_flag", BOOLEAN, default=False),
    ),
)

PATIENTS = TableSpec(
    "patients",
    feed="patient_feed",
    min_rows=100,
    fields=(
        Field("patient_id", width=20, required=True),
        Field("age", INTEGER, bounds=VALID_AGES),
        Field("gender", width=1, allowed=("M", "F", "U")),
        Field("race", width=50),
        Field("insurance_type", width=50),
        Field("zip_code", width=10),
        Field("state", width=2),
    ),
)

ADMISSIONS = TableSpec(
    "admissions",
    feed="admission_feed",
    min_rows=500,
    fields=(
        Field("admission_id", width=20, required=True),
        Field("patient_id", width=20, parent="patients"),
        Field("hospital_id", width=10, parent="hospitals"),
        Field("admit_date", DATE, required=True),
        Field("discharge_date", DATE),
        Field("admission_type", width=30),
        Field("primary_diagnosis_code", width=10),
        Field("primary_diagnosis_desc", width=200),
        Field("los_days", INTEGER),
        Field("readmitted_30_days", BOOLEAN, default=False),
        Field("discharge_disposition", width=50),
        Field("total_charges", DecimalType(12, 2)),
        Field("icu_hours", INTEGER, default=0),
    ),
)

DIAGNOSES = TableSpec(
    "diagnoses",
    feed="diagnosis_feed",
    min_rows=500,
    fields=(
        Field("diagnosis_id", width=20, required=True),
        Field("admission_id", width=20, parent="admissions"),
        Field("icd_code", width=10, required=True),
        Field("icd_description", width=200),
        Field("diagnosis_rank", INTEGER),
        Field("diagnosis_type", width=30),
    ),
)

COSTS = TableSpec(
    "medicare_costs",
    feed="cost_feed",
    min_rows=10,
    fields=(
        Field("cost_id", width=20, required=True),
        Field("hospital_id", width=10, parent="hospitals"),
        Field("drg_code", width=10),
        Field("drg_description", width=200),
        Field("total_discharges", INTEGER),
        Field("avg_covered_charges", DecimalType(14, 2)),
        Field("avg_total_payments", DecimalType(14, 2)),
        Field("avg_medicare_payments", DecimalType(14, 2)),
        Field("year", INTEGER),
    ),
)

# In load order: every table comes after its parents.
TABLES = {
    spec.name: spec for spec in (HOSPITALS, PATIENTS, ADMISSIONS, DIAGNOSES, COSTS)
}

# The 30-day readmission flag, as reported by the source system.
LABEL = "readmitted_30_days"

RUN_LOG = "load_runs"
RUN_LOG_SCHEMA = struct(
    run_id=LONG,
    dag_id=TEXT,
    run_type=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    rows_loaded=LONG,
    status=TEXT,
    error_message=TEXT,
    created_at=TIMESTAMP,
)

PATIENT_HISTORY = struct(
    struct(patient_id=TEXT, version=INTEGER, valid_from=DATE, valid_to=DATE),
    **{field.name: field.type for field in PATIENTS.fields[1:]},
)

READMISSION_MART = "mart_readmission_analysis"
COST_MART = "mart_cost_analysis"
PATIENT_MART = "mart_patient_summary"
MARTS = (READMISSION_MART, COST_MART, PATIENT_MART)
