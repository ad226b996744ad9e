"""A synthetic dataset of five enrolments, small enough to compute every expected result by hand.

| Enrolment | Result    | Grade | Clicks in months 1, 2 | Flagged at months 1, 2 (importance 1) |
| --------- | --------- | ----- | --------------------- | ------------------------------------- |
| OLD 1     | Fail      | 30    | 5, 0                  | yes, yes                              |
| OLD 2     | Pass      | 80    | 10, 20                | no, no                                |
| NEW 1     | Pass      | 40    | 30, 0                 | yes, no                               |
| NEW 3     | Withdrawn | 40    | 0, 0                  | yes, yes                              |
| NEW 4     | none yet  | 100   | 8, 0                  | no, yes                               |
"""

from tests.awkward import EARLY

OLD = ("A", "2023J")
NEW = ("A", "2024J")
IDLE = ("B", "2024J")
UNLISTED = ("C", "2024J")

_SUBMISSIONS = [
    (1, 1, 12, 0, 30.0),
    (1, 2, 10, 1, 80.0),
    (3, 1, 5, 0, 40.0),
    (3, 3, 11, 0, 40.0),
    (3, 4, None, 0, 100.0),
    (2, 9, 1, 0, None),
]
_CLICKS = [
    (*OLD, 1, 1, -1, 2),
    (*OLD, 1, 1, -1, 3),
    (*OLD, 2, 1, 6, 10),
    (*OLD, 2, 1, 30, 20),
    (*NEW, 1, 2, 0, 30),
    (*NEW, 3, 3, 35, None),
    (*NEW, 4, 2, 1, 6),
    (*NEW, 4, 3, 2, 2),
    # Excluded from click totals: another course's site, a null date, an unknown site.
    (*NEW, 4, 1, 3, 99),
    (*NEW, 4, 2, None, 99),
    (*NEW, 4, 77, 3, 99),
]

CAMPUS_ROWS = {
    "courses": [(*OLD, 240), (*NEW, 240), (*IDLE, 200)],
    "assessments": [
        (1, *OLD, "TMA", 10, 100.0),
        (2, *OLD, "Exam", None, 100.0),
        (3, *NEW, "TMA", 10, 50.0),
        (4, *UNLISTED, "CMA", 20, 0.0),
    ],
    "vle": [
        (1, *OLD, "forum", 1, 1),
        (2, *NEW, "forum", None, None),
        (3, *NEW, "quiz", 3, 1),
        (4, *NEW, "Quiz", 1, 2),
    ],
    "student_info": [
        (*OLD, 1, "F", "nan", "e", "i", "a", 0, 60, "N", "Fail"),
        (*OLD, 2, "M", None, "e", "i", "a", 0, 60, "N", "Pass"),
        (*NEW, 1, "F", "N", "e", "i", "a", 1, 60, "N", "Pass"),
        (*NEW, 3, "M", "N", "e", "i", "a", 0, 60, "N", "Withdrawn"),
        (*NEW, 4, "M", "N", "e", "i", "a", 0, 60, "N", None),
    ],
    "student_registration": [
        (*OLD, 1, 0, None),
        (*OLD, 2, 0, None),
        (*NEW, 1, 0, None),
        (*NEW, 3, 0, 40),
        (*NEW, 4, 0, None),
    ],
    "student_assessment": [(*row, EARLY) for row in _SUBMISSIONS],
    "student_vle": [(*row, EARLY) for row in _CLICKS],
    "stored_trees": [
        (1, 1, 0, 1, 2, "average_score", 50.0, 4.0, 4.0),
        (1, 1, 1, -1, -1, "", -2.0, 3.0, 1.0),
        (1, 1, 2, -1, -1, "", -2.0, 1.0, 3.0),
        (1, 2, 0, 1, 2, "vle_click_month_1", 9.0, 4.0, 4.0),
        (1, 2, 1, -1, -1, "", -2.0, 4.0, 1.0),
        (1, 2, 2, -1, -1, "", -2.0, 0.0, 3.0),
        (2, 1, 0, -1, -1, "", -2.0, 1.0, 1.0),
    ],
}
