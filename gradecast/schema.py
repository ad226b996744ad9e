"""The data model: keys, table schemas and the names of the feature columns.

A *course* is one presentation of a module, and an *enrolment* is one student in one course. Every
``date*`` column counts days from the start of the course and may be negative. A *horizon* is the
number of months of course data available to a model.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = [*COURSE_KEY, "id_student"]
TREE_KEY = ["importance", "months"]

# The enrolment key ordered for fast sorting: the numeric ID resolves almost every comparison.
STUDENT_FIRST_KEY = ["id_student", *COURSE_KEY]

# Clustering order for incrementally updated tables: new rows rarely affect earlier presentations.
PRESENTATION_FIRST_KEY = ["code_presentation", "code_module", "id_student"]

COURSE_DDL = "code_module string, code_presentation string"
ENROLMENT_DDL = f"{COURSE_DDL}, id_student bigint"

DAYS_PER_MONTH = 30
HORIZONS = (1, 2, 3, 4, 5, 6, 7)


@dataclass(frozen=True)
class FeatureLayout:
    """Feature table layout: ``slots`` scores and ``periods`` click periods of ``days`` days."""

    days: int = DAYS_PER_MONTH
    periods: int = len(HORIZONS)
    slots: int = len(HORIZONS)

    def __post_init__(self):
        if min(self.days, self.periods, self.slots) < 1:
            raise ValueError(f"Need at least one day, period and slot: {self}.")

    @property
    def score_slots(self) -> list[str]:
        return [f"assessment_{slot + 1}_score" for slot in range(self.slots)]

    @property
    def click_periods(self) -> list[str]:
        unit = "month" if self.days == DAYS_PER_MONTH else "period"
        return [f"vle_click_{unit}_{period + 1}" for period in range(self.periods)]

    @property
    def columns(self) -> list[str]:
        """All columns of the feature table."""
        base_columns = EXTENDED_SCHEMA.names[
            : EXTENDED_SCHEMA.names.index(SCORE_SLOTS[0])
        ]
        return [*base_columns, *self.score_slots, *self.click_periods]


MONTHLY_LAYOUT = FeatureLayout()
SCORE_SLOTS = MONTHLY_LAYOUT.score_slots
CLICK_MONTHS = MONTHLY_LAYOUT.click_periods

# Numeric features that do not depend on the horizon.
CONTEXT_FEATURES = [
    "num_of_prev_attempts",
    "studied_credits",
    "module_presentation_length",
    "course_difficulty",
]
NUMERIC_FEATURES = [
    "num_of_prev_attempts",
    "studied_credits",
    "module_presentation_length",
    "average_score",
    "sum_clicks",
    "course_difficulty",
    *SCORE_SLOTS,
    *CLICK_MONTHS,
]
STUDENT_CATEGORIES = [
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
]
ENCODED_CATEGORIES = [*STUDENT_CATEGORIES, "final_result"]

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_COURSE_TYPES = dict.fromkeys(COURSE_KEY, _TEXT)
_ENROLMENT_TYPES = {**_COURSE_TYPES, "id_student": _LONG}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "courses": _table(**_COURSE_TYPES, module_presentation_length=_INT),
    "assessments": _table(
        id_assessment=_LONG,
        **_COURSE_TYPES,
        assessment_type=_TEXT,
        date=_INT,
        weight=_DOUBLE,
    ),
    "vle": _table(
        id_site=_LONG,
        **_COURSE_TYPES,
        activity_type=_TEXT,
        week_from=_INT,
        week_to=_INT,
    ),
    "student_info": _table(
        **_ENROLMENT_TYPES,
        gender=_TEXT,
        region=_TEXT,
        highest_education=_TEXT,
        imd_band=_TEXT,
        age_band=_TEXT,
        num_of_prev_attempts=_INT,
        studied_credits=_INT,
        disability=_TEXT,
        final_result=_TEXT,
    ),
    "student_registration": _table(
        **_ENROLMENT_TYPES, date_registration=_INT, date_unregistration=_INT
    ),
    "student_assessment": _table(
        id_assessment=_LONG,
        id_student=_LONG,
        date_submitted=_INT,
        is_banked=_INT,
        score=_DOUBLE,
        loaded_at=TimestampType(),
    ),
    "student_vle": _table(
        **_ENROLMENT_TYPES,
        id_site=_LONG,
        date=_INT,
        sum_click=_LONG,
        loaded_at=TimestampType(),
    ),
    "csv_lines": _table(
        line_id=_LONG, feed=_TEXT, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "stored_trees": _table(
        importance=_INT,
        months=_INT,
        node_no=_LONG,
        left_no=_LONG,
        right_no=_LONG,
        feature=_TEXT,
        threshold=_DOUBLE,
        fail_mass=_DOUBLE,
        pass_mass=_DOUBLE,
    ),
}

# The feature table: one row per enrolment that has both clicks and submissions.
EXTENDED_SCHEMA = _table(
    **{field.name: field.dataType for field in TABLE_SCHEMAS["student_info"]},
    date_registration=_INT,
    date_unregistration=_INT,
    module_presentation_length=_INT,
    assessments_amount=_LONG,
    average_score=_DOUBLE,
    sum_clicks=_LONG,
    course_difficulty=_DOUBLE,
    **dict.fromkeys(SCORE_SLOTS, _DOUBLE),
    **dict.fromkeys(CLICK_MONTHS, _LONG),
)

# Maps each of the seven student record tables to its CSV file or delivery feed name.
CSV_NAMES = {
    "courses": "courses",
    "assessments": "assessments",
    "vle": "vle",
    "student_info": "studentInfo",
    "student_registration": "studentRegistration",
    "student_assessment": "studentAssessment",
    "student_vle": "studentVle",
}
SOURCE_TABLES = list(CSV_NAMES)


def csv_schema(table_name: str) -> StructType:
    """Return a table's CSV schema, excluding the ``loaded_at`` column added by the loader."""
    return StructType(
        [field for field in TABLE_SCHEMAS[table_name] if field.name != "loaded_at"]
    )
