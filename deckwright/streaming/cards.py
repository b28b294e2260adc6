"""Live table of legal cards, updated incrementally as card documents arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.ranking import keep_first
from deckwright.plans.documents import is_eligible, parse_documents
from deckwright.streaming.live_table import LiveTable

_CARD_ATTRIBUTES = (
    "name",
    "mana_cost",
    "type_line",
    "oracle_text",
    "rarity",
    "edhrec_rank",
)


class LegalCards(LiveTable):
    """Cards whose latest exported document is commander-legal and available in paper.

    Ineligible cards are retained as tombstones so that an older, late-arriving document cannot
    restore them. The streaming query itself is stateless.
    """

    def __init__(self, documents: DataFrame, folder: str | None = None):
        card = F.col("card")
        card_updates = parse_documents(documents, *_CARD_ATTRIBUTES).select(
            *(card[name].alias(name) for name in ("oracle_id", *_CARD_ATTRIBUTES)),
            "exported_at",
            "line_id",
            is_eligible(card).alias("is_eligible"),
        )
        super().__init__(card_updates.dropna(subset="oracle_id"), folder)

    def part(self, batch: DataFrame) -> DataFrame:
        return self.combine(batch)

    def combine(self, partials: DataFrame) -> DataFrame:
        return keep_first(
            partials, ["oracle_id"], [F.desc("exported_at"), F.desc("line_id")]
        )

    def read(self) -> DataFrame:
        return self.combined().filter("is_eligible").drop("is_eligible")
