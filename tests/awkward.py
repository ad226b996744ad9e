"""Synthetic edge-case rows to append to the sample tables."""

from datetime import UTC, datetime

NAN = float("nan")
BIG_ID = 2**62 + 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EARLY = datetime(2024, 11, 30, 23, 59, 59, tzinfo=UTC)
LATE = datetime(2024, 12, 1, tzinfo=UTC)

SPECIAL_CHAR_COURSE = ("Z/Z=9 %", "2024J")
LOWERCASE_COURSE = ("z/z=9 %", "2022B")

EDGE_CASE_STRINGS = [
    'comma, "quote" and \\ backslash\\',
    "line\nbreak",
    "carriage\r\nreturn",
    "lone\rreturn",
    "  outer spaces\t",
    "it's ${spark.app.name} `here`",
    "#hash",
    "～ before the emoji by code point, after it in UTF-16",
    "\U0001f393",
    '"',
    "null",
]

_STUDENTS = [
    (*SPECIAL_CHAR_COURSE, BIG_ID + i) for i in range(len(EDGE_CASE_STRINGS))
] + [(*LOWERCASE_COURSE, BIG_ID)]

_LINES = [
    ("studentVle", "header"),
    ("studentVle", f"{SPECIAL_CHAR_COURSE[0]},{SPECIAL_CHAR_COURSE[1]},7,1,-3,"),
    (
        "studentVle",
        f'"{SPECIAL_CHAR_COURSE[0]}","{SPECIAL_CHAR_COURSE[1]}","{BIG_ID}","1","210","00000000000000000000005"',
    ),
    ("studentVle", f"{SPECIAL_CHAR_COURSE[0]},{SPECIAL_CHAR_COURSE[1]},7,1,,4"),
    ("studentVle", f"{SPECIAL_CHAR_COURSE[0]},{SPECIAL_CHAR_COURSE[1]},7,2,1,4"),
    (
        "studentInfo",
        f'{SPECIAL_CHAR_COURSE[0]},{SPECIAL_CHAR_COURSE[1]},{BIG_ID}, F,"two\nlines",,"",,0,60,N,Pass',
    ),
    (
        "studentInfo",
        f'{SPECIAL_CHAR_COURSE[0]},{SPECIAL_CHAR_COURSE[1]},8,F,"open quote,a,b,c,0,60,N,Pass',
    ),
    ("studentAssessment", f"1,{BIG_ID},5,0,10"),
    ("studentAssessment", f"1,{BIG_ID},5,0,-20.5"),
    ("studentAssessment", f"2,{BIG_ID + 1},5,0,"),
    ("studentAssessment", "1,9,5,0,77"),
    ("studentAssessment", "404,9,5,0,77"),
    ("StudentInfo", None),
]

EDGE_CASE_ROWS = {
    "courses": [(*SPECIAL_CHAR_COURSE, 240), (*LOWERCASE_COURSE, 240)],
    "assessments": [
        (1, *SPECIAL_CHAR_COURSE, "TMA", -4, 12.5),
        (2, *SPECIAL_CHAR_COURSE, "exam", 30, 0.0),
        (3, *SPECIAL_CHAR_COURSE, "Exam", None, 100.0),
        (4, *LOWERCASE_COURSE, "CMA", 209, -5.0),
    ],
    "vle": [
        (1, *SPECIAL_CHAR_COURSE, "forum", 0, 1),
        (2, *LOWERCASE_COURSE, EDGE_CASE_STRINGS[0], 5, 2),
    ],
    "student_info": [
        (
            *key,
            "",
            EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)],
            None,
            "D1",
            None,
            0,
            60,
            "N",
            result,
        )
        for i, (key, result) in enumerate(
            zip(_STUDENTS, ["Pass", "Fail", "pass", "unknown", None, "Distinction"] * 2)
        )
    ],
    "student_registration": [
        (*key, None, withdrawal_day)
        for key, withdrawal_day in zip(_STUDENTS, [None, INT_MIN, 30, INT_MAX] * 3)
    ],
    "student_assessment": [
        *[(1, key[2], 10, 0, 40.0 + i, EARLY) for i, key in enumerate(_STUDENTS)],
        *[(2, BIG_ID, None, None, 150.0, LATE)] * 9,
        (2, BIG_ID, INT_MIN, 1, -30.0, EARLY),
        (3, BIG_ID + 1, INT_MAX, 0, 0.0, EARLY),
        (1, BIG_ID + 9, 10, 0, NAN, LATE),
        (1, BIG_ID + 9, 10, 0, None, EARLY),
        (4, BIG_ID, 29, 0, 63.25, EARLY),
    ],
    "student_vle": [
        *[
            (*key, 1, day, 1, EARLY)
            for key in _STUDENTS
            for day in (-8, -7, 6, 7, 21, 36)
        ],
        (*SPECIAL_CHAR_COURSE, BIG_ID, 1, INT_MIN, 3, EARLY),
        (*SPECIAL_CHAR_COURSE, BIG_ID, 1, INT_MAX, 2**40, LATE),
        (*SPECIAL_CHAR_COURSE, BIG_ID + 1, 1, 209, -2, EARLY),
        (*LOWERCASE_COURSE, BIG_ID, 2, 210, None, EARLY),
    ],
    "csv_lines": [
        (10**12 + line_no, feed, f"{feed} made up.csv", line_no, text)
        for line_no, (feed, text) in enumerate(_LINES, start=1)
    ],
    "stored_trees": [
        (4, 1, 0, -1, -1, "", -2.0, 1.0, 1.0),
        (4, 3, 0, 1, 2, "region__nan", 0.5, 3.0, 3.0),
        (4, 3, 1, -1, -1, "", -2.0, 1.0, 2.0),
        (4, 3, 2, -1, -1, "", -2.0, 2.0, 1.0),
    ],
}
