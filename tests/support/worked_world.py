"""An example dataset covering ties, nulls and boundary values, small enough to verify by hand."""

import json
from datetime import date

from tests.support import rows
from tests.support.rows import at

OLD_DOWNLOAD_URI = "older download"


def build_example_dataset() -> dict[str, list[dict]]:
    return {
        "bulk_manifests": _build_manifests(),
        "card_documents": _build_documents(),
        "oracle_cards": _cards(),
        "lookup_responses": _build_responses(),
        "commanders": [
            rows.make_commander("pa", "a", "Aria"),
            rows.make_commander("pa2", "a", "Aria"),
            rows.make_commander("pb", "b", "Bran"),
            rows.make_commander("pg", "gone", "Ghost"),
        ],
        "commander_lists": _build_lists(),
        "decks": [
            rows.make_deck(1, "Aria", owner_id=1, theme="fire"),
            *[
                rows.make_deck(
                    2, "Aria", owner_id=2, theme="ice", saved_at=at(30 * 24 - 1)
                )
            ]
            * 2,
            rows.make_deck(3, "Bran", owner_id=3, saved_at=at(30 * 24)),
            rows.make_deck(4, "Aria", saved_at=None),
            rows.make_deck(5, "Cora", saved_at=at(-1)),
            rows.make_deck(7, "Aria", saved_at=at(90 * 24)),
        ],
        "deck_cards": [
            rows.make_deck_lines(1, "Aria", ["Bolt"])[0] | {"quantity": 3},
            *rows.make_deck_lines(1, "Aria", ["Bolt", "Cave"]),
            *rows.make_deck_lines(2, "Aria", ["Bolt", "Doom"]),
            *rows.make_deck_lines(3, "Bran", ["Cave", "Zzz"]),
            *rows.make_deck_lines(5, "Cora", [None]),
            *rows.make_deck_lines(6, None, ["Bolt"]),
            rows.make_deck_lines(7, "Aria", ["Bolt"])[0] | {"quantity": None},
        ],
        "card_swaps": [
            *[rows.make_swap(1, 1, "Doom", "Bolt")] * 2,
            rows.make_swap(2, 2, "Zzz", "Cave"),
            rows.make_swap(3, 1, "Bolt", "Bolt"),
            rows.make_swap(4, 3, None, "Bolt"),
            rows.make_swap(5, 5, "Bolt", "Cave"),
            rows.make_swap(6, 6, "Bolt", "Cave"),
        ],
    }


def _build_manifests() -> list[dict]:
    def build_manifest(manifest_id: int, *items: dict) -> dict:
        return rows.make_manifest(manifest_id, body=json.dumps({"data": items}))

    oracle_item = {"name": "Oracle Cards"}
    return [
        rows.make_manifest(1, OLD_DOWNLOAD_URI),
        rows.make_manifest(2),
        rows.make_manifest(3, body=None),
        build_manifest(4),
        build_manifest(5, {"name": "oracle cards", "download_uri": "wrong case"}),
        build_manifest(
            6,
            {"name": "Art"},
            oracle_item,
            oracle_item | {"download_uri": "listed second"},
        ),
    ]


def _build_documents() -> list[dict]:
    aria = rows.make_card("a", "Aria", leads=True)
    bran = rows.make_card("b", "Bran", leads=True)
    doom = rows.make_card("z", "Doom")
    old_cards = {1: aria, 2: doom, 12: bran | {"name": "Brann"}}
    new_cards = {
        3: aria | {"oracle_text": "Draw."},
        4: aria | {"oracle_text": None},
        5: bran,
        6: rows.make_card("x1", "Bolt"),
        7: doom | {"legalities": {"commander": "banned"}},
        8: rows.make_card("y", "Cave", games=[]),
        10: {"name": "Anon"},
        11: rows.make_card("n", "Nova"),
    }
    return [
        *(
            rows.make_document(*line, download_uri=OLD_DOWNLOAD_URI)
            for line in old_cards.items()
        ),
        *(rows.make_document(*line, exported_at=at(10)) for line in new_cards.items()),
        rows.make_document(9, {}, body=None, exported_at=at(10)),
    ]


def _cards() -> list[dict]:
    aria = {
        "type_line": "Legendary Creature — Elf Scribe",
        "mana_cost": "{W}",
        "edhrec_rank": 5,
    }
    bran = {
        "type_line": "Creature — Elf // Land — Cave",
        "oracle_text": "Make an Artifact.",
    }
    bolt = {
        "type_line": "Instant",
        "cmc": 1.5,
        "released_at": date(2024, 1, 1),
        "set": "abc",
    }
    cave = {"type_line": "Land", "cmc": 0.0, "oracle_text": "yield {G}"}
    return [
        *[rows.make_card("a", "Aria", leads=True, **aria)] * 2,
        rows.make_card("b", "Bran", leads=True, **bran),
        rows.make_card("c", "Cora", leads=True),
        rows.make_card("x1", "Bolt", **bolt),
        rows.make_card("x2", "Bolt", type_line="Sorcery", cmc=9.0, rarity="bonus"),
        # These two were released 180 and 181 days before the latest release.
        rows.make_card("y", "Cave", released_at=date(2023, 7, 5), **cave),
        rows.make_card(
            "z", "Doom", released_at=date(2023, 7, 4), type_line="Artifact", cmc=9.0
        ),
    ]


def _build_responses() -> list[dict]:
    statistics = {"rank": 3, "deck_price": {"low": 1.5}}
    old_lands = {
        "Lands": [{"name": "Cave", "synergy": 0.5}, {"name": "Bolt", "synergy": 0.25}]
    }
    new_lands = {
        "Lands": [{"name": "Cave", "synergy": 0.75}],
        "More Lands ": [{"name": "Doom"}],
    }
    return [
        *rows.make_successful_responses(
            0, "Aria", commander_data=statistics, top_lands=old_lands
        ),
        rows.make_response(20, "Aria", "top_lands", {}, run_id=2, http_status=503),
        *[rows.make_response(21, "Aria", "top_lands", new_lands, run_id=2, attempt=2)]
        * 2,
        rows.make_response(22, "Bran", "top_lands", {}, run_id=2, http_status=None),
        rows.make_response(23, "Bran", "new_cards", {}, run_id=2, body=""),
    ]


def _build_lists() -> list[dict]:
    entries = [
        ("pa", "high_synergy", 0, "Bolt", 0.5, 1, 4),
        ("pa", "high_synergy", 1, "Cave", 0.25, 2, 4),
        ("pa", "high_synergy", 2, "Doom", -0.5, 1, 0),
        ("pa", "instant", 0, "Bolt", 0.25, 3, 4),
        ("pa", "instant", 1, "Bolt", None, 5, 4),
        ("pb", "high_synergy", 0, "Bolt", 0.5, 2, 4),
        ("pb", "high_synergy", 1, " bolt", 0.0, None, None),
        ("pg", "high_synergy", 0, None, 0.125, 1, 2),
        ("orphan", "land", 0, "Cave", 0.5, 1, 2),
    ]
    columns = ("name", "synergy", "num_decks", "potential_decks")
    *matched, orphan = (
        rows.make_list_row(*entry[:3], **dict(zip(columns, entry[3:])))
        for entry in entries
    )
    return [*matched, orphan | {"header": "odd"}]
