"""Parity and compensation expressions. Decimal arithmetic keeps large amounts exact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

MONTHS_PER_YEAR = 12
COMPENSATION_TYPE = "decimal(30,6)"


def is_even(number: Column) -> Column:
    """Return whether a number is even: false for fractional values and null for null input."""
    # Decimal modulo is slow, so use it only as a fallback for numbers that exceed 64 bits.
    as_bigint = number.try_cast("bigint")
    return coalesce((as_bigint == number) & (as_bigint % 2 == 0), number % 2 == 0)


def majority_parity(n_even: Column, n_odd: Column) -> Column:
    """Return 'TRUE' if most values are even, 'FALSE' if most are odd, and 'EQUAL' otherwise."""
    return when(n_even > n_odd, "TRUE").when(n_odd > n_even, "FALSE").otherwise("EQUAL")


def validate_pay_inputs(salary: Column, percent: Column) -> Column:
    """Return 'valid', or the reason code for invalid compensation inputs."""
    return (
        when(salary <= 0, "bad_salary")
        .when(~percent.between(0, 100), "bad_percent")
        .when(salary.isNull() | percent.isNull(), "missing_input")
        .otherwise("valid")
    )


def annual_compensation(salary: Column, percent: Column) -> Column:
    """Compute twelve months of salary plus a ``percent`` bonus on that total.

    Returns null unless the salary is positive and the percent is between 0 and 100. The formula
    avoids decimal division, which would lose precision.
    """
    amount = (100 + percent) * salary * lit(Decimal(MONTHS_PER_YEAR) / 100)
    return when((salary > 0) & percent.between(0, 100), amount.cast(COMPENSATION_TYPE))
