"""A four-card dataset with two commanders: Aria is complete and Cora has one failed lookup."""

from tests.support import rows


def build_small_dataset() -> dict[str, list[dict]]:
    aria = rows.make_card("o1", "Aria", leads=True)
    cora = rows.make_card("o3", "Cora", leads=True)
    bolt = rows.make_card("o2", "Bolt", mana_cost="{R}")
    dire = rows.make_card("o4", "Dire")
    downloaded_cards = [
        aria,
        {**bolt, "id": "first printing"},
        {**bolt, "id": "reprint"},
        {**cora, "mana_cost": "{G}"},
        {**dire, "legalities": {"commander": "banned"}},
    ]
    lists = {
        "high_synergy_cards": {
            "High Synergy Cards": [{"name": "Bolt", "synergy": 0.25}]
        },
        "top_instants": {
            "Instants": [{"name": "Bolt", "synergy": 0.5}, {"name": "Unknown"}]
        },
    }
    return {
        "card_documents": [
            *(
                rows.make_document(line_id, card)
                for line_id, card in enumerate(downloaded_cards)
            ),
            rows.make_document(8, {}, body=None),
            rows.make_document(9, dire, download_uri="another download"),
        ],
        "oracle_cards": [aria, aria, cora, dire],
        "lookup_responses": [
            *rows.make_successful_responses(0, "Aria", **lists),
            *rows.make_successful_responses(100, "Cora")[:-1],
            rows.make_response(200, "Cora", "top_lands", {}, http_status=503),
        ],
        "commanders": [
            rows.make_commander("p1", "o1", "Aria"),
            rows.make_commander("p3", "o3", "Cora"),
        ],
        "commander_lists": [
            rows.make_list_row(row_id, "land", 0, name="Dire")
            for row_id in ("p1", "p3")
        ],
    }
