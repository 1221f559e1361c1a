"""A table with one row per key, upserted by rewriting only the affected hash buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crawlweave.functions import sql
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import prefilter_with_bloom_filter
from crawlweave.session import staged
from crawlweave.sinks.table import Layout, Load, Table

BUCKET_COLUMN = "key_bucket"

MIN_BUCKETS = 16


class KeyedTable(Table):
    """A copy-on-write table that stores each bucket in a single load, so reads stay plain scans as upserts accumulate.

    A new table defaults to one bucket per shuffle partition, with a minimum of ``MIN_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = tuple(keys)
        buckets = buckets or max(
            MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.layout = self.describe()[1] if self.loads() else self._in_buckets(buckets)
        self._own_merges: set[Load] = set()

    def _in_buckets(self, buckets: int) -> Layout:
        return Layout(
            {
                BUCKET_COLUMN: f"pmod(xxhash64({', '.join(map(sql.identifier, self.keys))}), {buckets:d})"
            },
            self.keys,
        )

    def upsert(self, df: DataFrame, load_name: str | None = None) -> None:
        """Insert or update the rows. Keys must be unique and are compared null-safely.

        If a load named ``load_name`` already exists, this is a no-op. Unaffected buckets are not rewritten.
        """
        if load_name and self.has_load(load_name):
            return
        # These loads are deleted a full merge after being superseded, which gives their readers time to finish.
        expired_loads = self._own_merges.difference(self.live_loads())
        if self.loads():
            with staged(self._with_stored_key_types(df), "changes") as changes_df:
                unchanged_df = self._match(
                    self._buckets_of(changes_df), changes_df, "left_anti"
                )
                self.replace_partitions(
                    union_all([unchanged_df, changes_df]), name=load_name
                )
        else:
            self.replace_partitions(df, name=load_name)
        for load in expired_loads:
            self.folder.file_system.delete(self.folder.location(load.folder), True)
        self._own_merges = self._own_merges - expired_loads | {self.loads()[-1]}

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are in ``lookup_df``. Only their buckets are read, and none is fully shuffled."""
        keys_df = self._with_stored_key_types(lookup_df.select(*self.keys))
        return self._match(
            prefilter_with_bloom_filter(self._buckets_of(keys_df), keys_df, self.keys),
            keys_df.distinct(),
            "left_semi",
        )

    def _with_stored_key_types(self, df: DataFrame) -> DataFrame:
        """Cast the keys to the stored types, since the same number hashes to a different bucket at a different width."""
        schema = self.describe()[0]
        return df.withColumns(
            {key: df[key].cast(schema[key].dataType) for key in self.keys}
        )

    def _buckets_of(self, df: DataFrame) -> DataFrame:
        affected_buckets = (
            df.selectExpr(f"string({self.layout.partition_by[BUCKET_COLUMN]})")
            .distinct()
            .collect()
        )
        return self.read(
            sql.is_in(BUCKET_COLUMN, (bucket for (bucket,) in affected_buckets))
        )

    def _match(self, stored_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_key = sql.struct(*self.keys)
        return stored_df.join(
            keys_df.selectExpr(f"{join_key} AS _given"),
            expr(f"{join_key} = _given"),
            how,
        )

    def rebucket(self, buckets: int) -> None:
        """Rewrite the whole table with a new bucket count, for use when it has outgrown the current one."""
        self.layout = self._in_buckets(buckets)
        self.replace(self.read())
