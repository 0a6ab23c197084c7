"""Parameters of a before / pivot / after study.

Every constant the analyses use lives in one frozen ``StudySpec`` so that a
study can be rerun with other editions, another pivot year or other weights
without touching operator code.  The defaults are the values of the original
study of the winter editions around 1988.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


# The nine studied winter editions, matched exactly against ``entries.edition``.
STUDIED_EDITIONS = (
    "1972 Winter",
    "1976 Winter",
    "1980 Winter",
    "1984 Winter",
    "1988 Winter",
    "1992 Winter",
    "1994 Winter",
    "1998 Winter",
    "2002 Winter",
)

# Outcome strings that count as an award, in tier order; matched exactly.
AWARD_TIERS = ("Gold", "Silver", "Bronze")


@dataclass(frozen=True)
class StudySpec:
    """All tunable values of the study.

    ``w_pre``/``w_pivot`` blend the earlier periods into one baseline,
    ``n_pre``/``n_post`` are the per-edition divisors of entry counts, and the
    two epsilons keep the relative-growth ratios finite.
    """

    editions: tuple[str, ...] = STUDIED_EDITIONS
    tiers: tuple[str, ...] = AWARD_TIERS
    pivot_year: int = 1988
    w_pre: float = 0.8
    w_pivot: float = 0.2
    n_pre: int = 4
    n_post: int = 4
    rate_epsilon: float = 0.0001
    entry_epsilon: float = 0.1
    top_n: int = 10
    snapshot_years: tuple[int, int, int] = (1972, 1988, 2002)
    team_gold_threshold: int = 1
    default_team_size: int = 1
    bloc_group: str = "bloc"
    cohort_group: str = "cohort"
    max_event_length: int = 200
    sweep_pivots: tuple[int, ...] = field(
        default=(1976, 1980, 1984, 1988, 1992, 1994, 1998)
    )

    def with_pivot(self, year: int) -> "StudySpec":
        return replace(self, pivot_year=year)


DEFAULT_SPEC = StudySpec()
