"""The study as a chain of lazy frames.

``Study`` wires the operators together for one input folder: cleaned
entries, facts, team sizes, period aggregates, the balanced panel, the sized
panel and rates.  Each stage is a lazy DataFrame built once per ``Study``,
so a report only runs the part of the chain it reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from periodscope.operators import periods as P
from periodscope.operators import prepare, teams
from periodscope.sources.tables import StudyTables
from periodscope.spec import DEFAULT_SPEC, StudySpec


class Study:
    """Lazy stages of the before / pivot / after study over one set of tables."""

    def __init__(self, tables: StudyTables, spec: StudySpec = DEFAULT_SPEC, merge_bloc: bool = True):
        self.tables = tables
        self.spec = spec
        self.merge_bloc = merge_bloc

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, spec: StudySpec = DEFAULT_SPEC, merge_bloc: bool = True):
        return cls(StudyTables.load(spark, folder), spec, merge_bloc)

    @classmethod
    def from_facts(cls, tables: StudyTables, facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> "Study":
        """A study whose facts are given (for example read back from a stored table)."""
        study = cls(tables, spec)
        study.__dict__["facts"] = facts
        return study

    @cached_property
    def clean(self) -> DataFrame:
        return prepare.clean_entries(self.tables.entries, self.spec)

    def clean_to_facts(self, clean: DataFrame) -> DataFrame:
        """Facts built from given cleaned rows (for example a stored cleaned table)."""
        return prepare.enrich_entries(
            clean, self.tables.committees, self.tables.study_groups, self.spec, self.merge_bloc
        )

    @cached_property
    def facts(self) -> DataFrame:
        return self.clean_to_facts(self.clean)

    @cached_property
    def bloc_label(self) -> DataFrame:
        return prepare.group_label(self.tables.study_groups, self.spec.bloc_group)

    @cached_property
    def bloc_members(self) -> DataFrame:
        return prepare.group_members(self.tables.study_groups, self.spec.bloc_group)

    @cached_property
    def cohort_members(self) -> DataFrame:
        return prepare.group_members(self.tables.study_groups, self.spec.cohort_group)

    @cached_property
    def team_sizes(self) -> DataFrame:
        return teams.team_size_table(self.tables.team_sizes, self.spec)

    @cached_property
    def denominators(self) -> DataFrame:
        return teams.event_denominators(self.facts, self.team_sizes, self.spec)

    @cached_property
    def periods(self) -> DataFrame:
        return P.period_aggregates(self.facts, self.spec)

    @cached_property
    def panel(self) -> DataFrame:
        return P.balanced_panel(self.periods)

    @cached_property
    def sized(self) -> DataFrame:
        return P.sized_panel(self.panel, self.team_sizes, self.spec)

    @cached_property
    def rates(self) -> DataFrame:
        return P.award_rates(self.sized)

    @cached_property
    def averages(self) -> DataFrame:
        return P.participation_averages(self.sized, self.spec)
