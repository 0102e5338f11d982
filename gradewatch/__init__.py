"""Find the students who may lose a scholarship: grading, risk models and reports on Apache Spark."""

__version__ = "0.1.0"
