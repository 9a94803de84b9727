"""Generate synthetic tables of any size for demos and load tests without real patient data.

Random values are derived from a hash of the seed, row ID and column name. The output is therefore
independent of partitioning, and reloading it replaces rows instead of duplicating them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.common.ranking import range_partitioned_row_number
from wardbook.schema import ADMISSIONS, COSTS, DIAGNOSES, HOSPITALS, PATIENTS, TableSpec

SEED = 42

# Categorical values to sample from.
STATES = ("MA", "NY", "CA", "TX", "FL", "IL", "PA", "OH", "GA", "NC")
HOSPITAL_TYPES = ("Acute Care", "Critical Access", "Teaching", "Specialty")
GENDERS = ("M", "F")
RACES = ("White", "Black", "Hispanic", "Asian", "Other")
INSURERS = ("Medicare", "Medicaid", "Private", "Self-Pay", "VA")
ADMISSION_TYPES = ("Emergency", "Elective", "Urgent", "Newborn")
DISPOSITIONS = ("Home", "SNF", "Rehab", "AMA", "Expired", "Home Health")

# Common ICD-10 codes and diagnosis-related groups (DRGs), with short labels.
DIAGNOSIS_CODES = {
    "I21.0": "Anterior heart attack",
    "J18.9": "Pneumonia",
    "N18.3": "Kidney disease, stage 3",
    "E11.9": "Type 2 diabetes",
    "I50.9": "Heart failure",
    "J44.1": "COPD flare-up",
    "A41.9": "Sepsis",
    "K92.1": "Melena",
    "I63.9": "Ischaemic stroke",
    "M54.5": "Low back pain",
    "I10": "Hypertension",
    "Z79.4": "Long-term insulin use",
    "F32.9": "Depressive episode",
    "G43.909": "Migraine",
    "K29.70": "Gastritis",
}
BILLING_GROUPS = {
    "470": "Hip or knee replacement",
    "871": "Sepsis, major complications",
    "291": "Heart failure, major complications",
    "292": "Heart failure, complications",
    "193": "Pneumonia, major complications",
    "194": "Pneumonia, complications",
    "682": "Kidney failure, major complications",
    "683": "Kidney failure, complications",
    "392": "Digestive disorders",
    "641": "Metabolic disorders",
}


@dataclass(frozen=True)
class _SeededRandom:
    """Deterministic pseudorandom column generator, keyed on the ID column named by ``row``."""

    seed: int
    row: str

    def _bits(self, salt: str, *extra_cols: Column) -> Column:
        return F.xxhash64(F.lit(f"{self.seed} {salt}"), self.row, *extra_cols)

    def integer(self, salt: str, low: int, high: int) -> Column:
        return F.pmod(self._bits(salt), F.lit(high - low + 1)) + low

    def uniform(self, salt: str, low: float = 0, high: float = 1) -> Column:
        return F.shiftrightunsigned(self._bits(salt), 11) * ((high - low) / 2**53) + low

    def pick(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def shuffled(self, salt: str, items: Column) -> Column:
        keyed_items = F.transform(
            items, lambda x: F.struct(self._bits(salt, x), x.alias("item"))
        )
        return F.sort_array(keyed_items)["item"]

    def key(self, salt: str) -> Column:
        """Return a 20-character key whose 120 bits make collisions negligible at any scale."""
        digest = F.md5(F.concat_ws(" ", F.lit(f"{self.seed} {salt}"), self.row))
        return F.substring(F.base64(F.unhex(digest)), 1, 20)


def _lookup_label(labels: Mapping[str, str], code: Column) -> Column:
    return F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[code]


def _with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number, ordered by the first column, as a join key for sampling."""
    single_group_df = df.selectExpr("*", "true AS everyone")
    return range_partitioned_row_number(
        single_group_df, ["everyone"], df.columns[:1], name
    ).drop("everyone")


def _table(df: DataFrame, spec: TableSpec, **columns: Column) -> DataFrame:
    typed_cols = [F.col(field.name).cast(field.type) for field in spec.fields]
    return df.withColumns(columns).select(typed_cols)


def hospitals(spark: SparkSession, count: int = 50, seed: int = SEED) -> DataFrame:
    """Generate hospitals with 50 to 800 beds, uniformly distributed across states and types."""
    rng = _SeededRandom(seed, "id")
    state = rng.pick("hospital state", STATES)
    return _table(
        spark.range(1, count + 1),
        HOSPITALS,
        hospital_id=F.format_string("H%04d", "id"),
        hospital_name=F.format_string("%s General Hospital %d", state, "id"),
        state=state,
        city=F.format_string("City_%d", "id"),
        bed_count=rng.integer("beds", 50, 800),
        hospital_type=rng.pick("type", HOSPITAL_TYPES),
        teaching_flag=rng.uniform("teaching") < 0.5,
    )


def patients(spark: SparkSession, count: int = 5_000, seed: int = SEED) -> DataFrame:
    """Generate patients aged 18 to 90 with uniformly distributed demographics."""
    rng = _SeededRandom(seed, "id")
    return _table(
        spark.range(count),
        PATIENTS,
        patient_id=rng.key("patient"),
        age=rng.integer("age", 18, 90),
        gender=rng.pick("gender", GENDERS),
        race=rng.pick("race", RACES),
        insurance_type=rng.pick("insurance", INSURERS),
        zip_code=rng.integer("zip", 10_000, 99_999),
        state=rng.pick("patient state", STATES),
    )


def admissions(
    patients: DataFrame,
    hospitals: DataFrame,
    stays_per_patient: float = 3,
    seed: int = SEED,
) -> DataFrame:
    """Generate three years of admissions, sampling the given patients and hospitals uniformly.

    The readmission probability is 12%, plus 8 points for stays over 7 days and 6 for ages over 65.
    """
    rng = _SeededRandom(seed, "id")
    patient_count = patients.count()
    hospital_count = hospitals.count()
    sampled_df = patients.sparkSession.range(
        round(patient_count * stays_per_patient)
    ).withColumns(
        {
            "patient": rng.integer("patient", 1, max(patient_count, 1)),
            "hospital": rng.integer("hospital", 1, max(hospital_count, 1)),
            "admit_date": F.expr("DATE '2021-01-01'")
            + rng.integer("day", 0, 1095).cast("int"),
            "los_days": rng.integer("length", 1, 30).cast("int"),
            "primary_diagnosis_code": rng.pick("diagnosis", DIAGNOSIS_CODES),
        }
    )
    patient_index_df = _with_row_number(patients.select("patient_id", "age"), "patient")
    hospital_index_df = _with_row_number(hospitals.select("hospital_id"), "hospital")
    readmission_prob = F.expr(
        "0.12 + if(los_days > 7, 0.08, 0) + if(age > 65, 0.06, 0)"
    )
    return _table(
        sampled_df.join(patient_index_df, "patient").join(
            hospital_index_df, "hospital"
        ),
        ADMISSIONS,
        admission_id=rng.key("stay"),
        discharge_date=F.date_add("admit_date", "los_days"),
        admission_type=rng.pick("admission type", ADMISSION_TYPES),
        primary_diagnosis_desc=_lookup_label(
            DIAGNOSIS_CODES, F.col("primary_diagnosis_code")
        ),
        readmitted_30_days=rng.uniform("readmission") < readmission_prob,
        discharge_disposition=rng.pick("disposition", DISPOSITIONS),
        total_charges=rng.uniform("charges", 2_000, 120_000),
        icu_hours=F.when(
            rng.uniform("icu") < 0.3, rng.integer("icu hours", 0, 72)
        ).otherwise(0),
    )


def diagnoses(admissions: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate 1 to 5 distinct secondary diagnoses per admission, excluding its primary code."""
    rng = _SeededRandom(seed, "admission_id")
    candidates = F.array_except(
        F.lit(list(DIAGNOSIS_CODES)), F.array("primary_diagnosis_code")
    )
    codes = F.slice(
        rng.shuffled("codes", candidates), 1, rng.integer("count", 1, 5).cast("int")
    )
    exploded_df = admissions.select(
        "admission_id", F.posexplode(codes).alias("place", "icd_code")
    )
    return _table(
        exploded_df.withColumn("row", F.concat_ws(" ", "admission_id", "place")),
        DIAGNOSES,
        diagnosis_id=_SeededRandom(seed, "row").key("diagnosis"),
        icd_description=_lookup_label(DIAGNOSIS_CODES, F.col("icd_code")),
        diagnosis_rank=F.col("place") + 2,
        diagnosis_type=F.lit("Secondary"),
    )


def costs(hospitals: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate a cost record, in one of three years, for about 70% of hospital and DRG pairs."""
    rng = _SeededRandom(seed, "row")
    hospital_drgs_df = (
        hospitals.select(
            "hospital_id", F.explode(F.lit(list(BILLING_GROUPS))).alias("drg_code")
        )
        .withColumn("row", F.concat_ws(" ", "hospital_id", "drg_code"))
        .filter(rng.uniform("offered") < 0.7)
    )
    charges = rng.uniform("billed", 8_000, 80_000)
    payments = charges * rng.uniform("paid", 0.3, 0.6)
    return _table(
        hospital_drgs_df,
        COSTS,
        cost_id=rng.key("cost"),
        drg_description=_lookup_label(BILLING_GROUPS, F.col("drg_code")),
        total_discharges=rng.integer("discharges", 10, 500),
        avg_covered_charges=charges,
        avg_total_payments=payments,
        avg_medicare_payments=payments * rng.uniform("medicare", 0.8, 0.95),
        year=rng.integer("year", 2021, 2023),
    )


def generate_tables(
    spark: SparkSession, scale: float = 1, seed: int = SEED
) -> dict[TableSpec, DataFrame]:
    """Generate all five tables with consistent foreign keys.

    Scale 1 produces 50 hospitals, 5,000 patients and 15,000 admissions.
    """
    hospitals_df = hospitals(spark, round(50 * scale), seed)
    patients_df = patients(spark, round(5_000 * scale), seed)
    admissions_df = admissions(patients_df, hospitals_df, seed=seed)
    return {
        HOSPITALS: hospitals_df,
        PATIENTS: patients_df,
        ADMISSIONS: admissions_df,
        DIAGNOSES: diagnoses(admissions_df, seed),
        COSTS: costs(hospitals_df, seed),
    }
