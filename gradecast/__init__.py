"""Early, explainable detection of students at risk of failing a course. Built on PySpark."""

__version__ = "0.1.0"
