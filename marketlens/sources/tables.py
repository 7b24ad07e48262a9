"""Loading the marketplace tables.

``Marketplace`` is a lazy bundle of the nine tables.  A query takes one and
decides per table whether it works on the rows as given (profiling and
audits, where repeats must count) or on the distinct rows (analytics, where
an identical repeated row must count once).

Rows equal in their key are copies.  Both ways of removing them used here
(``dropDuplicates`` on the key, ``distinct`` over the projected columns) keep
Spark's map-side partial aggregation, so copies collapse inside each input
partition before the shuffle: even a row repeated so often that its copies
make up a third of the table reaches the reducers as one row per map task.
Orders and customers are deduplicated on their key, which leaves them
hash-partitioned by the key their joins use.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens.sources import schemas

# Tables whose key is unique in the stored data need no deduplication.
_UNIQUE = {"products", "sellers", "category_translation"}

# Tables deduplicated on their key, so the result comes out hash-partitioned
# by the key their joins use.  Other tables use a hash ``distinct`` over the
# projected columns, which aggregates faster than keeping the first value of
# each string column and whose partitioning is not reused anyway.
_BY_KEY = {"market_orders", "customers"}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the declared columns of ``<path>/<name>.parquet``.

    A declared column that the file lacks, or has with another type, is an
    error; Spark would read it as NULL.  Further columns are left out.
    """
    schema, _ = schemas.TABLES[name]
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    stored = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table {name} lacks the columns {', '.join(wrong)}; it has {df.schema.simpleString()}")
    return df.select(*schema.fieldNames())


def distinct_rows(name: str, df: DataFrame) -> DataFrame:
    """Remove identical repeated rows of one table, keeping one copy.

    Rows equal in the key are copies, so keeping one row per key and
    keeping one row per distinct value of all (projected) columns agree.
    """
    _, key = schemas.TABLES[name]
    if key is None:
        return df.distinct()
    if name in _UNIQUE:
        return df
    if name in _BY_KEY:
        return df.dropDuplicates(list(key))
    return df.distinct()


class Marketplace:
    """Lazy bundle of the nine marketplace tables.

    Attributes give the tables as given; ``clean`` gives a bundle of the
    same tables with identical repeated rows removed.  Tables that are known
    to hold each row and key once (``unique``) are not searched for repeats.
    """

    def __init__(self, loader: Callable[[str], DataFrame], *, distinct: bool = False, unique: bool = False):
        self._loader = loader
        self._unique = unique
        self._cache: dict[str, DataFrame] = {}
        self._distinct = distinct
        self._clean: Marketplace | None = None

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, *, unique: bool = False) -> "Marketplace":
        """Tables stored as ``<path>/<table>.parquet``."""
        return cls(lambda name: read_table(spark, path, name), unique=unique)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Marketplace":
        """Tables given as DataFrames, by stored table name."""
        return cls(lambda name: frames[name])

    @classmethod
    def empty(cls, spark: SparkSession) -> "Marketplace":
        """Tables without rows."""
        return cls(lambda name: spark.createDataFrame([], schemas.TABLES[name][0]))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._loader(name)
            self._cache[name] = distinct_rows(name, df) if self._distinct else df
        return self._cache[name]

    def distinct(self, name: str, *columns: str, where: Column | None = None) -> DataFrame:
        """Distinct rows of one table, filtered and projected first.

        The filter and the projection are applied to the stored rows before
        repeats are removed (rows equal in the key are copies, so this is the
        same result), which lets Spark push the filter into the Parquet scan
        and read only the named columns plus the key.
        """
        df = self._loader(name)
        _, key = schemas.TABLES[name]
        if where is not None:
            df = df.where(where)
        if columns:
            keep = list(dict.fromkeys([*(key or ()), *columns]))
            df = df.select(*keep)
        return df if self._unique and key else distinct_rows(name, df)

    def once(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Rows of one table, joined to what their keys name, without repeats.

        The rows come out partitioned by ``by``, so a join by it needs no shuffle of
        its own.  Copies are moved with the rest, unless ``by`` is the table's key.
        """
        if self._unique:
            return df
        if schemas.TABLES[name][1] == (by,):
            return df.dropDuplicates([by])
        return df.repartition(by).distinct()

    @property
    def clean(self) -> "Marketplace":
        """The same tables with identical repeated rows counted once."""
        if self._distinct or self._unique:
            return self
        if self._clean is None:
            self._clean = Marketplace(self._loader, distinct=True)
        return self._clean

    @property
    def orders(self) -> DataFrame:
        return self.table("market_orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession


def query_job(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give ``query(t, ...)`` a batch entry point ``query.job(spark, path)``.

    The job reads the tables stored under ``path`` and runs the query with
    its defaults.
    """

    def job(spark: SparkSession, path: str) -> DataFrame:
        return query(Marketplace.from_path(spark, path))

    job.__name__ = query.__name__
    job.__qualname__ = f"{query.__qualname__}.job"
    job.__doc__ = f"Run ``{query.__name__}`` over the tables stored under ``path``."
    query.job = job
    return query
