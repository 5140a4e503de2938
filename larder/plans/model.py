"""The warehouse as a lazy dataflow over landed tables.

``Warehouse`` builds, once per instance, the frames most jobs share: validated
feeds, valid orders and tickets (one per id, earliest file wins), type 2
versions and current keys built from every daily copy, resolved and loaded
facts.  Nothing runs until an action; Catalyst prunes what a query does not use.

With dimensions built from all daily copies, loading hour by hour and loading
all hours at once give the same facts: a valid order loads from its earliest
valid copy if its parents are known, and later copies are skipped.  Batch
queries therefore use one window over the whole feed; the hourly job in
``larder.plans.hourly`` applies the same functions per batch of files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import contracts as K
from larder.operators import dimensions as D
from larder.operators import facts as X
from larder.operators import quality as Q
from larder.sources.tables import ARRIVAL_ORDER, Landing


class Warehouse:
    """Shared frames over one landing root.

    Instances are reused per session, root, rule set and date filter (see
    ``__new__``): the frames are lazy plans, so sharing them costs nothing and
    spares every query rebuilding the same validation and dimension plans.  The
    landed tables are read-only inputs; a new session sees newly landed files.
    """

    _instances: dict = {}

    def __new__(cls, spark: SparkSession, root: str, rules: tuple[Q.Rule, ...] = Q.RULES,
                batch_dates: list[str] | None = None):
        key = (spark.sparkContext.applicationId, id(spark), root, id(rules),
               tuple(batch_dates) if batch_dates else None)
        inst = cls._instances.get(key)
        if inst is None:
            inst = super().__new__(cls)
            inst._ready = False
            cls._instances[key] = inst
        return inst

    def __init__(self, spark: SparkSession, root: str, rules: tuple[Q.Rule, ...] = Q.RULES,
                 batch_dates: list[str] | None = None):
        if self._ready:
            return
        self._ready = True
        self.spark = spark
        self.land = Landing(spark, root)
        self.rules = rules
        self.batch_dates = batch_dates  # restrict daily copies to these dates, if given
        self._valid_master: dict[str, DataFrame] = {}
        self._versions: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ master data

    def master(self, contract: K.Contract) -> DataFrame:
        df = self.land.table(contract.table)
        if self.batch_dates is not None:
            df = df.where(F.col("batch_date").isin([F.to_date(F.lit(d)) for d in self.batch_dates]))
        return df

    def valid_master(self, contract: K.Contract) -> DataFrame:
        if contract.name not in self._valid_master:
            self._valid_master[contract.name] = D.valid_rows(self.master(contract), contract,
                                                             self.rules)
        return self._valid_master[contract.name]

    def versions(self, contract: K.Contract) -> DataFrame:
        if contract.name not in self._versions:
            keep = [c for c in contract.dimension_columns
                    if c != contract.key and c not in dict(contract.tracked)]
            self._versions[contract.name] = D.scd2_versions(self.valid_master(contract), contract,
                                                            keep=keep)
        return self._versions[contract.name]

    @cached_property
    def customer_keys(self) -> DataFrame:
        return D.current_keys(self.versions(K.CUSTOMERS), K.CUSTOMERS, "customer_sk")

    @cached_property
    def driver_keys(self) -> DataFrame:
        return D.current_keys(self.versions(K.DRIVERS), K.DRIVERS, "driver_sk")

    @cached_property
    def agent_keys(self) -> DataFrame:
        return D.current_keys(self.versions(K.AGENTS), K.AGENTS, "agent_sk")

    @cached_property
    def restaurant_keys(self) -> DataFrame:
        return self.valid_master(K.RESTAURANTS).select(
            X.as_long("restaurant_id").alias("restaurant_id")).distinct()

    def latest(self, contract: K.Contract, valid: bool = True) -> DataFrame:
        """Latest daily row per key (the latest copy's values)."""
        df = self.valid_master(contract) if valid else self.master(contract)
        return df.groupBy(contract.key).agg(
            F.max_by(F.struct(*[c for c in df.columns if c != contract.key]),
                     F.struct("batch_date", F.col("line_no") * -1)).alias("r")
        ).select(contract.key, "r.*")

    # ------------------------------------------------------------ orders

    @cached_property
    def order_feed(self) -> DataFrame:
        return self.land.feed(K.ORDERS.table)

    @cached_property
    def validated_orders(self) -> DataFrame:
        return Q.validate(self.order_feed, K.ORDERS, self.rules)

    @cached_property
    def valid_orders(self) -> DataFrame:
        """One clean row per order_id from its earliest file, with measures."""
        first = X.first_per_key(Q.clean_rows(self.validated_orders), "order_id", ARRIVAL_ORDER)
        return X.with_order_measures(first)

    @cached_property
    def resolved_orders(self) -> DataFrame:
        return X.resolve_orders(self.valid_orders, self.customer_keys, self.driver_keys,
                                self.restaurant_keys)

    @cached_property
    def loaded_orders(self) -> DataFrame:
        return self.resolved_orders.where("resolved")

    @cached_property
    def order_orphans(self) -> DataFrame:
        return self.resolved_orders.where(~F.col("resolved"))

    # ------------------------------------------------------------ tickets

    @cached_property
    def ticket_feed(self) -> DataFrame:
        return self.land.feed(K.TICKETS.table)

    @cached_property
    def validated_tickets(self) -> DataFrame:
        return Q.validate(self.ticket_feed, K.TICKETS, self.rules)

    @cached_property
    def valid_tickets(self) -> DataFrame:
        first = X.first_per_key(Q.clean_rows(self.validated_tickets), "ticket_id", ARRIVAL_ORDER)
        return X.with_ticket_measures(first)

    @cached_property
    def resolved_tickets(self) -> DataFrame:
        return X.resolve_tickets(self.valid_tickets,
                                 self.loaded_orders.select("order_id", "region_id"),
                                 self.agent_keys, self.customer_keys, self.driver_keys)

    @cached_property
    def loaded_tickets(self) -> DataFrame:
        return self.resolved_tickets.where("resolved")

    # ------------------------------------------------------------ ticket events

    @cached_property
    def event_feed(self) -> DataFrame:
        return self.land.feed(K.TICKET_EVENTS.table)

    @cached_property
    def validated_events(self) -> DataFrame:
        return Q.validate(self.event_feed, K.TICKET_EVENTS, self.rules)

    @cached_property
    def valid_events(self) -> DataFrame:
        return X.first_per_key(Q.clean_rows(self.validated_events), "event_id", ARRIVAL_ORDER)
