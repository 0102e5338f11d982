"""Row-level column expressions shared by all operators."""
