"""Build the 14 staging views, the intermediate view and the two mart tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.joins import materialize_lookup
from deckwright.operators.reshape import union_by_name
from deckwright.plans import marts, staging
from deckwright.session import materialize
from deckwright.sources.child_tables import child_table
from deckwright.sources.database import Database
from deckwright.sources.list_types import load_list_types
from deckwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A built model, queryable by `name` through `spark.sql`.

    Views that filter the same table share a `census` DataFrame for computing row counts. It
    labels each row of that table with its `model`.
    """

    name: str
    layer: str
    rows: DataFrame
    census: DataFrame | None = None

    @property
    def materialized(self) -> str:
        return "table" if self.layer == "marts" else "view"


def run_models(
    card_database: Database,
    enrichment_database: Database,
    list_types: DataFrame,
    warehouse: Warehouse,
) -> list[Model]:
    """Build all models from the two read-only databases and return them in build order."""
    cards = card_database.read("oracle_cards")
    commanders, commander_lists = enrichment_database.read_all(
        "commanders", "commander_lists"
    )
    models = _build_views(cards, commanders, commander_lists, list_types)
    mart_tables = build_marts(card_database, enrichment_database, list_types, warehouse)
    models += [Model(name, "marts", df) for name, df in mart_tables.items()]
    for model in models:
        model.rows.createOrReplaceTempView(model.name)
    return models


def build_marts(
    card_database: Database,
    enrichment_database: Database,
    list_types: DataFrame,
    warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Overwrite both marts, computing the intermediate model only once."""
    cards = card_database.read("oracle_cards")
    commanders, commander_lists = enrichment_database.read_all(
        "commanders", "commander_lists"
    )
    parents = materialize_lookup(commanders.select("row_id", "oracle_id", "name"))
    recommendations = materialize(
        staging.build_recommendations(parents, commander_lists, list_types)
    )
    return warehouse.replace(
        card_recommendations=marts.build_card_mart(recommendations, cards),
        commander_recommendations=marts.build_commander_mart(
            recommendations, commanders, cards
        ),
    )


def register_sql_views(warehouse: Warehouse, list_types: DataFrame) -> list[str]:
    """Register a warehouse's tables, child tables and views as temp views, without writing data."""
    relations = {
        name: table.read() for name, table in warehouse.written_tables().items()
    }
    if "commander_lists" in relations:
        child_names = [
            list_type.child_table for list_type in load_list_types(list_types)
        ]
        relations |= {
            name: child_table(relations["commander_lists"], name)
            for name in child_names
        }
    source_names = ("oracle_cards", "commanders", "commander_lists")
    if all(name in relations for name in source_names):
        views = _build_views(*(relations[name] for name in source_names), list_types)
        relations |= {view.name: view.rows for view in views}
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return sorted(relations)


def model_sizes(models: list[Model]) -> DataFrame:
    """Return one row per model with its layer, materialization and row count."""
    shared_labels = {
        id(model.census): model.census for model in models if model.census is not None
    }
    standalone_models = [model for model in models if model.census is None]
    labels = [
        *shared_labels.values(),
        *(m.rows.select(F.lit(m.name).alias("model")) for m in standalone_models),
    ]
    metadata_rows = [(model.name, model.layer, model.materialized) for model in models]
    metadata_array = F.array(*(F.struct(*map(F.lit, row)) for row in metadata_rows))
    metadata = (
        models[0]
        .rows.sparkSession.tvf.inline(metadata_array)
        .toDF("model", "layer", "materialized")
    )
    counts = union_by_name(labels).groupBy("model").agg(F.count("*").alias("row_count"))
    return metadata.join(counts, "model", "left").fillna(0, ["row_count"])


def _build_views(
    cards: DataFrame,
    commanders: DataFrame,
    commander_lists: DataFrame,
    list_types: DataFrame,
) -> list[Model]:
    prefix = "stg_commander_"
    matched_entries = commander_lists.join(list_types, ["field", "header"])
    model_labels = matched_entries.select(
        F.concat(F.lit(prefix), "field").alias("model")
    )
    list_models = [
        Model(
            prefix + list_type.field,
            "staging",
            staging.build_staged_list(commander_lists, list_type),
            model_labels,
        )
        for list_type in load_list_types(list_types)
    ]
    recommendations = staging.build_recommendations(
        commanders, commander_lists, list_types
    )
    intermediate = recommendations.drop(*staging.TIE_BREAKERS)
    return [
        Model("stg_oracle_cards", "staging", staging.build_staged_cards(cards)),
        Model(
            "stg_commanders",
            "staging",
            staging.build_staged_commanders(commanders, cards),
        ),
        *list_models,
        Model("int_commander_card_recommendations", "intermediate", intermediate),
    ]
