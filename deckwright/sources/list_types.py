"""Configuration for the 12 recommendation lists that the models read, used to build query plans."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from deckwright.errors import ConfigurationError
from deckwright.functions.keys import NESTING_SEPARATOR, PARENT_TABLE
from deckwright.sources.schemas import STATISTICS_FIELD

MAX_LIST_TYPES = 64


class ListType(NamedTuple):
    """A list identified by lookup `field` and section `header`. The lowest `priority` wins ties."""

    priority: int
    field: str
    header: str
    recommendation_type: str

    @property
    def child_table(self) -> str:
        return NESTING_SEPARATOR.join((PARENT_TABLE, self.field, self.header))


# The provider's published lists, used as the default when a source has no `list_types` table.
STANDARD_LISTS = (
    ListType(1, "high_synergy_cards", "high_synergy_cards", "high_synergy"),
    ListType(2, "top_cards", "top_cards", "top_cards"),
    ListType(3, "top_creatures", "creatures", "creature"),
    ListType(4, "top_instants", "instants", "instant"),
    ListType(5, "top_sorceries", "sorceries", "sorcery"),
    ListType(6, "top_enchantments", "enchantments", "enchantment"),
    ListType(7, "top_artifacts", "utility_artifacts", "utility_artifact"),
    ListType(8, "top_mana_artifacts", "mana_artifacts", "mana_artifact"),
    ListType(9, "top_planeswalkers", "planeswalkers", "planeswalker"),
    ListType(10, "top_utility_lands", "utility_lands", "utility_land"),
    ListType(11, "top_lands", "lands", "land"),
    ListType(12, "new_cards", "new_cards", "new_card"),
)


def load_list_types(list_types: DataFrame) -> list[ListType]:
    """Collect `list_types` in priority order, raising if it has more than `MAX_LIST_TYPES` rows."""
    rows = list_types.select(*ListType._fields).take(MAX_LIST_TYPES + 1)
    if len(rows) > MAX_LIST_TYPES:
        raise ConfigurationError(f"list_types has more than {MAX_LIST_TYPES} rows")
    return sorted(ListType(*row) for row in rows)


def get_list_fields(list_types: DataFrame) -> list[str]:
    """Return the distinct enrichment fields that contain lists."""
    return list(
        dict.fromkeys(list_type.field for list_type in load_list_types(list_types))
    )


def get_required_fields(list_types: DataFrame) -> list[str]:
    """Return the fields required for each commander: the statistics field and all list fields."""
    return [STATISTICS_FIELD, *get_list_fields(list_types)]
