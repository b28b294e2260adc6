"""Profile the loaded data before the models run on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.functions.keys import PARENT_TABLE, child_table_name, normalize_header
from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.ranking import number_rows, top_k
from deckwright.plans.responses import filter_by_fields, is_successful, explode_sections
from deckwright.session import materialize, get_parallelism
from deckwright.sources.list_types import get_list_fields
from deckwright.sources.schemas import ENTRY_FIELDS


def compute_table_sizes(
    commanders: DataFrame, commander_lists: DataFrame, list_types: DataFrame
) -> DataFrame:
    """List the enrichment tables by name, with their row counts and whether the models expect them."""
    table_name = child_table_name(F.col("field"), F.col("header")).alias("table_name")
    actual = commander_lists.groupBy(table_name).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("parent_id").alias("parent_count"),
    )
    status = (
        F.when(F.col("recommendation_type").isNull(), "unexpected")
        .when(F.col("row_count").isNull(), "missing")
        .otherwise("expected")
        .alias("status")
    )
    expected = list_types.select(table_name, "recommendation_type")
    child_tables = actual.join(expected, "table_name", "full").select(
        "table_name",
        status,
        "recommendation_type",
        coalesce_zero("row_count"),
        coalesce_zero("parent_count"),
    )
    parent_table = commanders.select(
        F.lit(PARENT_TABLE).alias("table_name"),
        F.lit("expected").alias("status"),
        F.count("*").alias("row_count"),
    )
    tables = child_tables.unionByName(parent_table, allowMissingColumns=True)
    return number_rows(tables, [], ["table_name"]).select(
        "table_name", F.col("place").cast("int"), *child_tables.columns[1:]
    )


def get_first_list_rows(commander_lists: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of each child table, ordered by key for a deterministic sample."""
    table_keys = ["field", "header"]
    sort_keys = ["parent_id", "list_idx"]
    first_rows = top_k(commander_lists, table_keys, sort_keys, limit)
    return first_rows.select(*table_keys, "place", *sort_keys, *ENTRY_FIELDS)


def summarize_response_sections(
    responses: DataFrame, list_types: DataFrame
) -> DataFrame:
    """Summarize the provider's section headers, their child tables and whether each is read."""
    successful = filter_by_fields(responses, get_list_fields(list_types)).filter(
        is_successful()
    )
    section_stats = (
        explode_sections(successful, "response_id", "requested_at", "field")
        .withColumn("entries", F.coalesce(F.array_size("entries"), F.lit(0)))
        .distinct()
        .groupBy("field", "section")
        .agg(
            F.count("*").alias("responses"),
            F.sum("entries").alias("entries"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
        .withColumn("header", normalize_header(F.col("section")))
    )
    return section_stats.join(list_types, ["field", "header"], "left").select(
        "field",
        "section",
        child_table_name(F.col("field"), F.col("header")).alias("child_table"),
        F.col("priority").isNotNull().alias("is_read"),
        "responses",
        "entries",
        "first_seen",
        "last_seen",
    )


def count_document_keys(documents: DataFrame) -> DataFrame:
    """For each JSON key seen in any download, count the documents per download that contain it."""
    entries = F.map_entries(F.from_json("body", "map<string,string>"))
    # A sentinel entry with a null key counts the document itself; malformed bodies yield no entries.
    sentinel = F.struct(F.lit(None), F.lit(None)).cast(
        "struct<key:string,value:string>"
    )
    counts = materialize(
        documents.select("download_uri", F.inline(F.concat(entries, F.array(sentinel))))
        .groupBy("download_uri", F.col("key").alias("json_key"))
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
    )
    is_total = F.col("json_key").isNull()
    downloads = counts.filter(is_total).select(
        "download_uri", F.col("present").alias("documents")
    )
    keys = counts.filter(~is_total).select("json_key").distinct()

    # Build the cross product of downloads and keys, hash-bucketing the keys to spread it across tasks.
    num_buckets = get_parallelism(documents.sparkSession)
    cross_product = downloads.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    ).join(
        keys.withColumn("share", F.pmod(F.hash("json_key"), F.lit(num_buckets))),
        "share",
    )
    return (
        cross_product.join(counts, ["download_uri", "json_key"], "left")
        .select(
            "download_uri",
            "json_key",
            "documents",
            coalesce_zero("present"),
            coalesce_zero("null_values"),
        )
        .withColumn("present_share", F.col("present") / F.col("documents"))
    )
