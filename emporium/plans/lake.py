"""Lazy access to every layer derived from one landing folder.

``Lake(spark, root)`` reads the landing feeds under ``root`` and exposes the
silver and gold tables as DataFrames built on first use. Nothing is
computed until an action runs; a report that needs only ``fact_orders``
pulls in only the feeds that table reads, and Catalyst prunes the columns
the report does not use down to the Parquet scans.

``Lake.from_warehouse(spark, path)`` instead reads tables that a refresh run
wrote under ``path`` (see :mod:`emporium.plans.refresh`), which is how
reports run in production: over materialised gold tables.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from emporium.plans import gold, silver
from emporium.sources.feeds import read_feed, read_table

DEFAULT_AS_OF = "2018-12-31"

# Session setting: keep silver and gold of a shared Lake in memory (spilling
# to disk) so successive reports over one landing folder reuse them.
PERSIST_SETTING = "emporium.lake.persist"

_shared: dict[tuple, "Lake"] = {}
_shared_lock = threading.Lock()


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: str = DEFAULT_AS_OF,
        warehouse: str | None = None,
        stored: tuple[str, ...] = (),
        feeds: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.warehouse = warehouse
        self.stored = set(stored)
        self._feeds: dict[str, DataFrame] = dict(feeds or {})
        self._tables: dict[str, DataFrame] = {}
        self._kept: list[DataFrame] = []

    @classmethod
    def from_warehouse(
        cls, spark: SparkSession, root: str, warehouse: str, as_of: str = DEFAULT_AS_OF, stored: tuple[str, ...] | None = None
    ) -> "Lake":
        """Tables named in ``stored`` (default: all silver and gold) are read from ``warehouse``."""
        return cls(spark, root, as_of=as_of, warehouse=warehouse, stored=cls.SILVER + cls.GOLD if stored is None else stored)

    @classmethod
    def shared(cls, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> "Lake":
        """One Lake per session, landing folder and date, reused across jobs.

        Its DataFrames are planned once; with ``emporium.lake.persist`` on
        (the default) each silver and gold table is also persisted the first
        time it is used, so later reports read it from executor storage
        instead of re-running the cleansing plans. ``Lake.forget`` drops it.
        """
        key = (id(spark), spark.sparkContext.applicationId, root, as_of)
        with _shared_lock:
            lake = _shared.get(key)
            if lake is None:
                lake = cls(spark, root, as_of=as_of)
                lake.persist = spark.conf.get(PERSIST_SETTING, "true").lower() == "true"
                _shared[key] = lake
            return lake

    @classmethod
    def forget(cls, spark: SparkSession | None = None) -> None:
        """Drop shared Lakes (of one session, or all) and unpersist their tables."""
        with _shared_lock:
            for key in list(_shared):
                if spark is None or key[0] == id(spark):
                    _shared.pop(key)._release()

    persist = False

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.persist:
            df = df.persist(StorageLevel.DISK_ONLY)
            self._kept.append(df)
        return df

    def _release(self) -> None:
        for df in getattr(self, "_kept", []):
            df.unpersist()

    def path(self, name: str) -> str:
        return f"{self.warehouse.rstrip('/')}/{name}"

    def _stored(self, name: str) -> DataFrame | None:
        if self.warehouse is None or name not in self.stored:
            return None
        return self.spark.read.parquet(self.path(name))

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.root, name)
        return self._feeds[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @property
    def states(self) -> DataFrame:
        return self.table("state_names")

    @property
    def categories(self) -> DataFrame:
        return self.table("category_names")

    # silver -----------------------------------------------------------------
    @cached_property
    def silver_orders(self) -> DataFrame:
        built = self._stored("silver_orders") or silver.silver_orders(self.feed("orders"), self.feed("order_items"))
        return self._keep(built)

    @cached_property
    def silver_customers(self) -> DataFrame:
        built = self._stored("silver_customers") or silver.silver_customers(self.feed("customers"), self.silver_orders)
        return self._keep(built)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        built = self._stored("silver_order_items") or silver.silver_order_items(self.feed("order_items"))
        return self._keep(built)

    @cached_property
    def silver_payments(self) -> DataFrame:
        built = self._stored("silver_payments") or silver.silver_payments(self.feed("payments"))
        return self._keep(built)

    @cached_property
    def silver_products(self) -> DataFrame:
        built = self._stored("silver_products") or silver.silver_products(self.feed("products"), self.silver_order_items)
        return self._keep(built)

    @cached_property
    def silver_reviews(self) -> DataFrame:
        built = self._stored("silver_reviews") or silver.silver_reviews(self.feed("reviews"))
        return self._keep(built)

    @cached_property
    def silver_sellers(self) -> DataFrame:
        built = self._stored("silver_sellers") or silver.silver_sellers(self.feed("sellers"), self.silver_order_items)
        return self._keep(built)

    # gold -------------------------------------------------------------------
    @cached_property
    def fact_orders(self) -> DataFrame:
        built = self._stored("fact_orders") or gold.fact_orders(
            self.silver_orders, self.silver_order_items, self.silver_payments, self.silver_reviews
        )
        return self._keep(built)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        built = self._stored("fact_order_items") or gold.fact_order_items(self.silver_order_items, self.silver_orders)
        return self._keep(built)

    @cached_property
    def dim_customers(self) -> DataFrame:
        built = self._stored("dim_customers") or gold.dim_customers(self.silver_customers, self.fact_orders, self.states, self.as_of)
        return self._keep(built)

    @cached_property
    def dim_products(self) -> DataFrame:
        built = self._stored("dim_products") or gold.dim_products(
            self.silver_products, self.silver_order_items, self.silver_reviews, self.categories
        )
        return self._keep(built)

    @cached_property
    def product_categories(self) -> DataFrame:
        return gold.product_categories(self.silver_products, self.categories)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        built = self._stored("dim_sellers") or gold.dim_sellers(self.silver_sellers, self.silver_order_items, self.silver_orders, self.states)
        return self._keep(built)

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._stored("dim_time") or gold.dim_time(self.spark, as_of=self.as_of)

    SILVER = ("silver_orders", "silver_customers", "silver_order_items", "silver_payments", "silver_products",
              "silver_reviews", "silver_sellers")
    GOLD = ("fact_orders", "fact_order_items", "dim_customers", "dim_products", "dim_sellers", "dim_time")
