"""Buyer attributes at order time: membership, new-member status and age."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published labels for members and non-members.
MEMBER = "會員"
NON_MEMBER = "非會員"

NEW_MEMBER_DAYS = 30

# Published age bands, mapped to their inclusive (min, max) ages.
AGE_BANDS = {
    "<16": (0, 15),
    "16-25": (16, 25),
    "26-35": (26, 35),
    "36-45": (36, 45),
    "46-55": (46, 55),
    "56-65": (56, 65),
    ">65": (66, 150),
}


def membership_label(is_member_col: str = "is_member") -> Column:
    """Map a membership flag to its label, preserving nulls."""
    return F.when(F.col(is_member_col), MEMBER).when(~F.col(is_member_col), NON_MEMBER)


def days_since_registration(
    date_col: str = "date", register_date_col: str = "register_date"
) -> Column:
    """Return the days from registration to ``date_col``; negative for orders before registration."""
    return F.datediff(date_col, register_date_col)


def is_new_member(days_registered: Column, max_days: int = NEW_MEMBER_DAYS) -> Column:
    """Return whether ``days_registered`` is at most ``max_days``, even if negative; false if null."""
    return F.coalesce(days_registered <= max_days, F.lit(False))


def age_on(date_col: str = "date", birth_date_col: str = "birth_date") -> Column:
    """Return age rounded to the nearest 365-day year, which can exceed completed years by one."""
    return F.round(F.datediff(date_col, birth_date_col) / 365).cast("int")


def age_band(age: Column) -> Column:
    """Map an age to its band; null if the age is null or out of range."""
    return F.coalesce(
        *(F.when(age.between(*bounds), band) for band, bounds in AGE_BANDS.items())
    )
