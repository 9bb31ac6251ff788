"""One linking run: its inputs and the DataFrames derived from them, built once."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tether.operators.link import link_records
from tether.operators.pages import vendor_records
from tether.operators.users import check_linkable_dates, join_practices, user_reference
from tether.settings import AS_OF, WINDOW_DAYS, work_dir, written
from tether.sources.tables import Inputs, read_inputs


class LinkRun:
    """Lazy DataFrames of a run over one set of inputs.

    Nothing runs until an action; each property is planned once and reused,
    so all reports of a run share one plan of the vendor ingest.  Call
    ``materialize_vendor`` when the vendor source is not stable between
    actions (a live API): the records are then written once and every later
    action reads that copy.
    """

    def __init__(self, inputs: Inputs, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS):
        self.inputs = inputs
        self.as_of = as_of
        self.days = days
        self._vendor: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "LinkRun":
        work_dir(spark)  # several reports checkpoint
        return cls(read_inputs(spark, folder), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.users.sparkSession

    @property
    def vendor(self) -> DataFrame:
        """Typed vendor records (with page, pos and fetched_at)."""
        if self._vendor is None:
            self._vendor = vendor_records(self.inputs.vendor_page, self.as_of, self.days)
        return self._vendor

    @vendor.setter
    def vendor(self, records: DataFrame) -> None:
        self._vendor = records

    def materialize_vendor(self, counted: Observation | None = None) -> DataFrame:
        """Write the records once and read that copy from now on, also after an executor is lost.

        ``counted`` observes their number as total_vendor_users.
        """
        vendor = self.vendor.observe(counted, F.count("*").alias("total_vendor_users")) if counted else self.vendor
        self._vendor = written(vendor, "vendor-records")
        return self._vendor

    @cached_property
    def joined(self) -> DataFrame:
        """Users with their practice location (users without one drop out)."""
        return join_practices(self.inputs.users, self.inputs.practices)

    @cached_property
    def linkable(self) -> DataFrame:
        """The users a record can match, as user_reference gives them; their dates are not checked."""
        return user_reference(self.joined, self.as_of, self.days)

    @cached_property
    def user_ref(self) -> DataFrame:
        """``linkable`` for the run's own rows: one user without a date, matched or not, stops the run."""
        check_linkable_dates(self.joined)
        return self.linkable

    @cached_property
    def enriched(self) -> DataFrame:
        """The linked rows, with page and pos of each vendor row kept."""
        return link_records(self.vendor, self.user_ref, keep=("page", "pos"))
