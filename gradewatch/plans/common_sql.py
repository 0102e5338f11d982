"""Shared DuckDB SQL fragments."""

from collections.abc import Iterable


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting ``{name}``, and join the results with ``separator``."""
    return separator.join(template.replace("{name}", name) for name in names)


def present(value: str) -> str:
    """Return SQL that casts the value to a double and replaces NaN with null."""
    return f"CASE WHEN NOT isnan(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def clip_sql(value: str, low: float, high: float) -> str:
    """Return SQL that clips the value to a range, preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def round_sql(value: str, decimals: int, function: str = "round") -> str:
    """Return SQL that rounds a double's decimal representation; pass ``round_even`` for half-even rounding."""
    return (
        f"{function}(({value})::VARCHAR::DECIMAL(38, 20), {decimals})::VARCHAR::DOUBLE"
    )


def first_non_null(value: str, order_by: str = "record_id") -> str:
    """Return a SQL aggregate for the first non-null value, ordered by ``order_by``."""
    return f"first({value} ORDER BY {order_by}) FILTER ({value} IS NOT NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0.0 when the denominator is not positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator}) / ({denominator}) ELSE 0::DOUBLE END"


def letter_grade(score: str) -> str:
    """Return SQL that maps a score to its letter grade."""
    return f"""CASE WHEN {score} >= 90 THEN 'A+' WHEN {score} >= 84 THEN 'A' WHEN {score} >= 76 THEN 'B+'
                    WHEN {score} >= 68 THEN 'B' WHEN {score} >= 60 THEN 'C+' WHEN {score} >= 52 THEN 'C'
                    WHEN {score} >= 45 THEN 'D' WHEN {score} >= 38 THEN 'E' ELSE 'NC' END"""


HAS_COMPLETE_KEY = "(student_id IS NOT NULL AND semester IS NOT NULL)"
