"""Conformed inputs of one warehouse root, built lazily and shared by the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators.journeys import build_journeys, hot_users
from touchcredit.operators.model import phase_shares, redistribute
from touchcredit.operators.ordering import HOME
from touchcredit.operators.touchpoints import JOURNEY_FIELDS, position_journeys
from touchcredit.operators.responses import first_offers
from touchcredit.schemas import (
    CREDIT_OFFERS, CHANNEL_REPORT, CONVERSIONS, SCORER_RESPONSES, SESSION_COSTS, SESSION_SOURCES, STORED_CREDIT,
)
from touchcredit.session import materialize
from touchcredit.sources import conform as C
from touchcredit.sources.store import finish_switch, parquet, read_path, table_exists, table_path


FEW_USERS = 1_000_000  # users that are sent to all tasks, about 20 MB


class Inputs:
    """The tables under ``root``, raw and conformed. Nothing is read until used.

    With ``keep``, the keys that sessions and orders repeat are looked up once, for jobs that read them several times.
    """

    def __init__(self, spark: SparkSession, root: str, keep: bool = False):
        self.spark = spark
        self.root = root
        self.keep = keep

    def raw(self, name: str) -> DataFrame:
        finish_switch(self.spark, self.root, name)
        return read_path(self.spark, table_path(self.root, name), name)

    def as_stored(self, name: str) -> DataFrame:
        """A table with the columns that its files really have."""
        finish_switch(self.spark, self.root, name)
        return parquet(self.spark, table_path(self.root, name))

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.root, name)

    @cached_property
    def _sessions(self) -> C.Conformed:
        return C.conform_session_sources(self.raw(SESSION_SOURCES), self.keep)

    @cached_property
    def _conversions(self) -> C.Conformed:
        return C.conform_conversions(self.raw(CONVERSIONS), self.keep)

    @cached_property
    def _costs(self) -> C.Conformed:
        return C.conform_session_costs(self.raw(SESSION_COSTS), self.keep)

    @property
    def _credit(self) -> C.Conformed:
        # Not cached: jobs append to this table, and a DataFrame lists its files when made.
        return C.conform_stored_credit(self.raw(STORED_CREDIT), self.keep)

    @property
    def sessions(self) -> DataFrame:
        return self._sessions.kept

    @property
    def conversions(self) -> DataFrame:
        return self._conversions.kept

    @property
    def costs(self) -> DataFrame:
        return C.conform_session_costs(self.raw(SESSION_COSTS)).kept  # needed once by each job

    @property
    def credit(self) -> DataFrame:
        """Stored credit: the conformed credit table, plus the first offer of
        every pair that only the streamed scorer responses have credited."""
        base = C.conform_stored_credit(self.raw(STORED_CREDIT)).kept
        if not self.has(CREDIT_OFFERS):
            return base
        pair = ["conv_id", "session_id"]
        offered = first_offers(self.raw(CREDIT_OFFERS)).select("conv_id", "session_id", "ihc")
        return base.unionByName(offered.join(base.select(*pair), pair, "left_anti"))

    @property
    def report(self) -> DataFrame:
        return self.raw(CHANNEL_REPORT)

    @property
    def responses(self) -> DataFrame:
        return self.raw(SCORER_RESPONSES)

    @cached_property
    def _hot(self) -> DataFrame:
        # Counted on the raw tables: one column of each, no conformance needed.
        return hot_users(self.raw(CONVERSIONS).select("user_id"), self.raw(SESSION_SOURCES).select("user_id"))

    @cached_property
    def _known_hot(self) -> DataFrame:
        return materialize(self._hot)

    def journeys(self, start_date: str | None = None, end_date: str | None = None,
                 uncredited: bool = False, costs: bool = True, only: DataFrame | None = None,
                 in_tasks: bool = False) -> DataFrame:
        """Journeys of all orders, or only of those without stored credit or whose ``conv_id`` is in ``only``;
        the others are dropped before the join."""
        orders, sessions = self.conversions, self.sessions
        if only is not None:
            orders = materialize(orders.join(only.select("conv_id").distinct(), "conv_id", "left_semi"))
            buyers = materialize(orders.select("user_id").distinct())
            if buyers.count() <= FEW_USERS:  # then the sessions of all others needn't be moved
                sessions = sessions.join(F.broadcast(buyers), "user_id", "left_semi")
        if uncredited:
            orders = orders.join(self.credit.select("conv_id").distinct(), "conv_id", "left_anti")
        return build_journeys(orders, sessions, self.costs if costs else None, start_date, end_date,
                              hot=self._known_hot if in_tasks else self._hot, in_tasks=in_tasks)

    def touchpoint_rows(self, start_date: str | None = None, end_date: str | None = None,
                        uncredited: bool = False, only: DataFrame | None = None) -> DataFrame:
        """Journeys with only the columns that scoring needs, so that positioning them writes no others."""
        return self.journeys(start_date, end_date, uncredited, costs=False, only=only).select(*JOURNEY_FIELDS)

    def model_journeys(self, start_date: str | None = None, end_date: str | None = None,
                       uncredited: bool = False, only: DataFrame | None = None) -> DataFrame:
        """Journeys for the built-in model, which needs no order among them: they stay in the tasks of their join."""
        rows = self.journeys(start_date, end_date, uncredited, costs=False, only=only, in_tasks=True)
        spread = ["_spread"] if self._known_hot.where("_session_slices > 1").take(1) else []
        return rows.select(*JOURNEY_FIELDS, *HOME, *spread)

    @cached_property
    def positioned(self) -> DataFrame:
        return position_journeys(self.touchpoint_rows())

    @cached_property
    def model_shares(self) -> DataFrame:
        """Every journey credited by the built-in model, before redistribution."""
        return phase_shares(position_journeys(self.model_journeys()))

    @cached_property
    def model_rows(self) -> DataFrame:
        """Every journey credited by the built-in model, after redistribution."""
        return redistribute(self.model_shares)
