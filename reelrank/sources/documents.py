"""Parse schemaless movie and rating collections from JSON strings in a `doc` column.

Each document is parsed into a variant, which carries its own schema. A type mismatch therefore
nulls only the affected value, whereas a collection-wide schema would widen the entire column to
string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    from_json,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from reelrank.functions.ratings import is_finite
from reelrank.runtime import ScratchTable, checkpoint, repartition_small_scan

# Groups: year, month, day, hour, minute, second, fraction, zone. Separators are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})"
    r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


def _with_parsed_body(documents: DataFrame) -> DataFrame:
    """Add `body`: the document as a variant if it is exactly one JSON object, otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the document is
    wrapped in an array with its hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64("doc")
    wrapped_doc = try_parse_json(concat(lit("["), "doc", lit(","), sentinel, lit("]")))
    is_single_object = col("doc").rlike(r"^\s*\{") & (
        try_variant_get("body", "$[1]", "bigint") == sentinel
    )
    return documents.withColumn("body", wrapped_doc).withColumn(
        "body", when(is_single_object, variant_get("body", "$[0]", "variant"))
    )


def _variant_to_long(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _variant_to_double(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_string_array(value: Column) -> Column:
    return array_compact(
        transform(value.try_cast("array<variant>"), _variant_to_string)
    )


def _variant_to_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp, expanding short forms that Spark's cast does not support."""
    text = value.try_cast("string")
    normalized = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


_FIELD_PARSERS = {
    "userid": _variant_to_long,
    "movieid": _variant_to_long,
    "rating": _variant_to_double,
    "ts": _variant_to_timestamp,
    "title": _variant_to_string,
    "genres": _variant_to_string_array,
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add `readable` and the typed movie and rating fields; missing or mistyped values are null."""
    raw_fields = {
        name: try_variant_get("body", f"$.{name}", "variant") for name in _FIELD_PARSERS
    }
    return (
        _with_parsed_body(documents)
        .withColumns(raw_fields | {"readable": isnotnull("body")})
        .withColumns(
            {name: parser(col(name)) for name, parser in _FIELD_PARSERS.items()}
        )
        .drop("body")
    )


class Collections:
    """Documents with a `collection_name`, parsed exactly once into a scratch table.

    When used as a context manager, it drops the scratch table on exit.
    """

    def __init__(self, documents: DataFrame):
        has_required_fields = (
            isnotnull("userid") & isnotnull("movieid") & is_finite("rating")
        )
        is_incomplete = (
            col("collection_name") == "ratings"
        ) & ~has_required_fields.eqNullSafe(True)
        reason = when(~col("readable"), "unreadable").when(is_incomplete, "incomplete")
        self._given = documents.columns
        self._parsed = ScratchTable(
            parse_documents(repartition_small_scan(documents))
            .withColumn("reason", reason)
            .withColumn("doc", when(isnotnull("reason"), col("doc")))
        )

    @property
    def rows(self) -> DataFrame:
        """Parseable documents from all collections, with all typed fields."""
        return self._parsed.frame.filter("readable").drop("doc", "readable", "reason")

    @property
    def movies(self) -> DataFrame:
        movies_df = self.rows.filter(
            "collection_name = 'movies' AND movieid IS NOT NULL"
        )
        return movies_df.select("movieid", "title", "genres")

    @property
    def ratings(self) -> DataFrame:
        """Ratings with a non-null `userid` and `movieid` and a finite `rating`."""
        valid_df = self._parsed.frame.filter(
            "collection_name = 'ratings' AND reason IS NULL"
        )
        return valid_df.select("userid", "movieid", "rating", "ts")

    @property
    def rejects(self) -> DataFrame:
        """Unparseable documents and incomplete ratings, with their input columns and `reason`."""
        return self._parsed.frame.filter("reason IS NOT NULL").select(
            *self._given, "reason"
        )

    def __enter__(self) -> "Collections":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parsed.drop()


def _infer_json_type() -> Column:
    """Infer the JSON type of `field` from its variant type in the `kind` column.

    Variants store integers wider than 64 bits as decimals or doubles. For numbers that large only,
    the raw JSON is checked to see whether the value was an integer literal.
    """
    variant_type = col("kind")
    raw_value = try_element_at(from_json("doc", "map<string, string>"), col("field"))
    overflows_long = F.abs(col("value").try_cast("double")) >= float(2**63)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(overflows_long & raw_value.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("double")
    )


def infer_schemas(documents: DataFrame) -> DataFrame:
    """Count documents by `collection_name`, top-level field and JSON type.

    `share` is the fraction of the collection's parseable documents. `merged_type` is the common
    type that can hold all values of the field.
    """
    exploded_fields = posexplode_outer(col("body").cast("map<string, variant>"))
    type_counts_df = checkpoint(
        _with_parsed_body(repartition_small_scan(documents))
        .select(
            "collection_name",
            "doc",
            "body",
            exploded_fields.alias("position", "field", "value"),
        )
        .withColumn("kind", schema_of_variant("value"))
        .groupBy("collection_name", "field", _infer_json_type().alias("json_type"))
        .agg(
            count("*").alias("docs"),
            expr("count_if(body IS NOT NULL AND coalesce(position, 0) = 0) AS opened"),
        )
    )
    doc_counts_df = type_counts_df.groupBy("collection_name").agg(
        F.sum("opened").alias("readable")
    )
    field_window = Window.partitionBy("collection_name", "field")
    observed_types = collect_set(nullif("json_type", lit("null"))).over(field_window)
    merged_type = expr("""CASE WHEN size(seen) = 0 THEN 'null'
                WHEN size(seen) = 1 THEN seen[0]
                WHEN seen = array('double', 'integer') THEN 'double'
                ELSE 'string' END""")
    return (
        type_counts_df.filter("field IS NOT NULL")
        .join(doc_counts_df, "collection_name")
        .withColumn("seen", sort_array(observed_types))
        .withColumns({"share": expr("docs / readable"), "merged_type": merged_type})
        .select("collection_name", "field", "json_type", "docs", "share", "merged_type")
    )
