"""Demographic cleaning for reports and models. Targeting uses stored ages without validation."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from offerlake.functions.text import as_column

GENDERS = ("Male", "Female")
YOUNGEST, OLDEST = 1, 120


def clean_age(age: Column | str) -> Column:
    """Replace out-of-range ages, such as the placeholders 0, -1 and 999, with null."""
    age = as_column(age)
    return when(age.between(YOUNGEST, OLDEST), age)


def age_decade(age: Column | str) -> Column:
    """Round a valid age down to a multiple of ten."""
    return (floor(clean_age(age) / 10) * 10).cast("int")


def known_gender(gender: Column | str) -> Column:
    """Return the gender if it exactly matches a CRM value, otherwise null."""
    gender = as_column(gender)
    return when(gender.isin(*GENDERS), gender)
