"""Declared schemas of the seven source tables.

Columns are bound by name, so the stored column order does not matter. The integer
day columns are signed offsets from the start of a presentation, not calendar dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table names in the order they are loaded and reported.
TABLE_NAMES = (
    "courses",
    "assessments",
    "vle",
    "student_registration",
    "student_info",
    "student_assessment",
    "student_vle",
)

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        ("code_module", _S),
        ("code_presentation", _S),
        ("module_presentation_length", _I),
    ),
    "assessments": _schema(
        ("code_module", _S),
        ("code_presentation", _S),
        ("id_assessment", _L),
        ("assessment_type", _S),
        ("date", _I),
        ("weight", _D),
    ),
    "vle": _schema(
        ("id_site", _L),
        ("code_module", _S),
        ("code_presentation", _S),
        ("activity_type", _S),
        ("week_from", _I),
        ("week_to", _I),
    ),
    "student_registration": _schema(
        ("id_student", _L),
        ("code_module", _S),
        ("code_presentation", _S),
        ("date_registration", _I),
        ("date_unregistration", _I),
    ),
    "student_info": _schema(
        ("id_student", _L),
        ("code_module", _S),
        ("code_presentation", _S),
        ("gender", _S),
        ("region", _S),
        ("highest_education", _S),
        ("imd_band", _S),
        ("age_band", _S),
        ("num_of_prev_attempts", _I),
        ("studied_credits", _I),
        ("disability", _S),
        ("final_result", _S),
    ),
    "student_assessment": _schema(
        ("id_assessment", _L),
        ("id_student", _L),
        ("date_submitted", _I),
        ("is_banked", _I),
        ("score", _D),
    ),
    "student_vle": _schema(
        ("id_student", _L),
        ("code_module", _S),
        ("code_presentation", _S),
        ("id_site", _L),
        ("date", _I),
        ("sum_click", _L),
    ),
}
