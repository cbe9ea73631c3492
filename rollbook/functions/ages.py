"""Age on census day and the age bands used in the report sheets."""

from __future__ import annotations

from dataclasses import dataclass

from rollbook.functions.text import Sql, case_when, string_literal

HOURS_PER_YEAR = 8766  # 365.25 days


def has_census_day(school_year: Sql = "school_year") -> Sql:
    """Check that the school year is a valid calendar year."""
    return f"{school_year} BETWEEN 1 AND 9999"


def census_day(school_year: Sql = "school_year") -> Sql:
    """Return 1 January of the school year, or null if the year is invalid."""
    return f"make_date(IF({has_census_day(school_year)}, {school_year}, NULL), 1, 1)"


def age_in_days(dob: Sql = "dob", school_year: Sql = "school_year") -> Sql:
    """Count the days from birth to census day. Negative for births after census day."""
    return f"datediff({census_day(school_year)}, {dob})"


def age_in_hours(dob: Sql = "dob", school_year: Sql = "school_year") -> Sql:
    """Count the hour boundaries crossed between birth and census day.

    ``dob`` may be a date or a timestamp. The type check is resolved at query planning time.
    """
    hour_of_birth = f"IF(typeof({dob}) = 'date', 0, hour({dob}))"
    return f"(24L * {age_in_days(dob, school_year)} - {hour_of_birth})"


def census_age(dob: Sql = "dob", school_year: Sql = "school_year") -> Sql:
    """Return the age on census day in 365.25-day years, truncated toward zero.

    This is not the calendar age: a child born on 1 January 2009 is still 4 on 1 January 2014.
    """
    return f"CAST({age_in_hours(dob, school_year)} DIV {HOURS_PER_YEAR} AS INT)"


@dataclass(frozen=True)
class AgeBands:
    """Single-year age bands from ``first`` to ``last``, with an open-ended band at each end.

    ``group_ends`` adds bands above the single years, each defined by its inclusive upper bound.
    ``unknown`` is the label for a null age, or ``None`` if the sheet has no row for it.
    """

    first: int
    last: int
    group_ends: tuple[int, ...] = ()
    unknown: str | None = "unknown"

    def label(self, age: Sql = "age") -> Sql:
        """Return the band label, such as ``<2``, ``7``, ``25-29`` or ``>29``."""
        bands = self._bands(age)
        return case_when(
            ((condition, label) for condition, label, _ in bands),
            string_literal(self.unknown),
        )

    def position(self, age: Sql = "age") -> Sql:
        """Return the band's zero-based row index on a sheet. Unknown ages come last."""
        unknown_position = self.last - self.first + len(self.group_ends) + 3
        return case_when(
            ((condition, position) for condition, _, position in self._bands(age)),
            "NULL" if self.unknown is None else unknown_position,
        )

    def _bands(self, age: Sql) -> list[tuple[Sql, Sql, Sql | int]]:
        """Return ``(condition, label, position)`` for each band, youngest first."""
        bands: list[tuple[Sql, Sql, Sql | int]] = [
            (f"{age} < {self.first}", string_literal(f"<{self.first}"), 0),
            (
                f"{age} <= {self.last}",
                f"CAST({age} AS STRING)",
                f"{age} - {self.first} + 1",
            ),
        ]
        prev_end = self.last
        position = self.last - self.first + 2
        for end in self.group_ends:
            bands.append(
                (f"{age} <= {end}", string_literal(f"{prev_end + 1}-{end}"), position)
            )
            prev_end, position = end, position + 1
        return [
            *bands,
            (f"{age} > {prev_end}", string_literal(f">{prev_end}"), position),
        ]


# The age rows printed on the sheets.
ALL_STUDENT_AGES = AgeBands(2, 24, group_ends=(29,), unknown=None)
PRIMARY_AGES = AgeBands(4, 24)
LOWER_SECONDARY_AGES = AgeBands(10, 24)
ENTRANT_AGES = AgeBands(4, 18)
