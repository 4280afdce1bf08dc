"""Document database access through the Spark connector provided by the deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get_json_object,
    isnotnull,
    json_tuple,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    max_by,
    struct,
    to_json,
    try_parse_json,
)

from reelrank.runtime import checkpoint
from reelrank.sources.documents import parse_documents
from reelrank.sources.formats import FORMAT_DEFAULTS

SYNC_LOG_COLLECTION = "syncs"


class DocumentDatabase:
    """Reads and writes document collections through a Spark data source.

    The `{collection}` placeholder in option values is replaced with the collection name.

    Live database connectors upsert by `_id`, so task retries and reruns are idempotent. With format
    `json` and a `path` option, each collection is an append-only folder of JSON Lines files, and
    superseded document versions are filtered out on read.
    """

    def __init__(self, spark: SparkSession, format: str, options: dict[str, str]):
        self.spark = spark
        self.format = format
        self._options = FORMAT_DEFAULTS.get(format, {}) | options

    def documents(self, collection: str) -> DataFrame:
        """Return the current documents as `(collection_name, doc)`, with `doc` as a JSON string."""
        if self.format == "json":
            docs_df = _drop_superseded_versions(
                self._load(collection, "text").toDF("doc")
            )
        else:
            doc_json = to_json(struct("*"), FORMAT_DEFAULTS["json"]).alias("doc")
            docs_df = self._load(collection, self.format).select(doc_json)
        return docs_df.select(lit(collection).alias("collection_name"), "doc")

    def upsert(
        self, collection: str, df: DataFrame, key_columns: list[str], sync: int
    ) -> None:
        """Upsert rows as documents tagged with `sync`, building `_id` from `key_columns`."""
        versioned_df = df.withColumn("sync", lit(sync).cast("bigint"))
        self._save(
            collection,
            self.format,
            versioned_df.withColumn("_id", concat_ws(":", *key_columns)),
        )

    def set_fields(
        self, collection: str, updates_df: DataFrame, join_key: str, sync: int
    ) -> None:
        """Apply `updates_df` to documents matched on `join_key`, preserving all other fields.

        Never inserts documents. Those without an `_id` cannot be replaced and are left unchanged.
        """
        updates_df = updates_df.withColumn("sync", lit(sync).cast("bigint"))
        update_columns = [name for name in updates_df.columns if name != join_key]
        if self.format != "json":
            changed_df = (
                self._load(collection, self.format)
                .drop(*update_columns)
                .join(updates_df, join_key)
            )
            self._save(
                collection,
                self.format,
                checkpoint(changed_df.filter("_id IS NOT NULL")),
            )
            return
        matched_df = (
            parse_documents(self.documents(collection))
            .select(join_key, "doc")
            .join(updates_df, join_key)
        )
        fields = try_parse_json("doc").try_cast("map<string, variant>")
        unchanged_fields = map_filter(
            fields, lambda name, _: ~name.isin(update_columns)
        )
        updated_fields = map_from_arrays(
            lit(update_columns), array([col(c).cast("variant") for c in update_columns])
        )
        changed_df = matched_df.filter(isnotnull(get_json_object("doc", "$._id")))
        self._save(
            collection,
            "text",
            changed_df.select(to_json(map_concat(unchanged_fields, updated_fields))),
        )

    def finish(self, sync: int) -> None:
        """Record in the sync log that all writes for `sync` are complete."""
        self.upsert(
            SYNC_LOG_COLLECTION,
            self.spark.sql("SELECT now() AS finished_at"),
            ["sync"],
            sync,
        )

    def latest(self, collection: str, schema: str) -> DataFrame:
        """Read the documents written by the latest completed sync, using the given schema.

        In a live database, a later sync that failed partway may have overwritten some of them.
        Those documents are missing from the result until that sync is rerun.
        """
        last_sync_df = self._load(SYNC_LOG_COLLECTION, self.format, "sync bigint").agg(
            F.max("sync")
        )
        docs_df = self._load(
            collection, self.format, f"_id string, sync bigint, {schema}"
        )
        latest_df = docs_df.filter(col("sync") == last_sync_df.scalar())
        return latest_df.dropDuplicates(["_id"]).drop("sync")

    def _load(
        self, collection: str, format: str, schema: str | None = None
    ) -> DataFrame:
        return self.spark.read.options(**self._options_of(collection)).load(
            None, format, schema
        )

    def _save(self, collection: str, format: str, df: DataFrame) -> None:
        df.write.options(**self._options_of(collection)).save(None, format, "append")

    def _options_of(self, collection: str) -> dict[str, str]:
        return {
            key: value.replace("{collection}", collection)
            for key, value in self._options.items()
        }


def _drop_superseded_versions(docs_df: DataFrame) -> DataFrame:
    """Keep the latest version per `_id`, plus unversioned documents that were never superseded."""
    version_fields = json_tuple("doc", "_id", "sync").alias("_id", "sync")
    docs_df = docs_df.select("doc", version_fields).withColumn(
        "sync", col("sync").try_cast("bigint")
    )
    is_versioned = isnotnull("_id") & isnotnull("sync")
    versioned_df = docs_df.filter(col("doc").contains('"sync"') & is_versioned)
    latest_df = versioned_df.groupBy("_id").agg(max_by("doc", "sync").alias("doc"))
    unversioned_df = docs_df.filter(~is_versioned).join(latest_df, "_id", "anti")
    return latest_df.select("doc").union(unversioned_df.select("doc"))
