"""Small randomized source tables with a high rate of edge cases and invalid data.

All data is synthetic, including the deliberately truncated and HTML bodies. Values are drawn
from short lists, so ties, name collisions and duplicate keys are common.
"""

import json
from datetime import date, datetime
from itertools import product
from random import Random

from deckwright.operators.baskets import MAX_ITEMS
from deckwright.queries.inputs import DEFAULT_COMMANDER
from deckwright.sources.list_types import STANDARD_LISTS
from deckwright.sources.schemas import STATISTICS_FIELD
from tests.support import rows
from tests.support.rows import at

COMMANDER_NAMES = [
    DEFAULT_COMMANDER,
    "",
    'O\'Hara, "Ace"',
    *(f"Leader {number}" for number in range(9)),
]

# The last two sort differently by code point than by UTF-16 code unit.
_NAME_VARIANTS = [
    "Éclair",
    "E\N{COMBINING ACUTE ACCENT}clair",
    " éCLAIR  ",
    "Dawn // Dusk",
    "Dawn",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{MATHEMATICAL FRAKTUR CAPITAL A}",
]
CARD_NAMES = [
    *COMMANDER_NAMES[:4],
    *_NAME_VARIANTS,
    *(f"Card {number}" for number in range(30)),
]

_DOWNLOAD_URIS = [
    rows.DOWNLOAD_URI,
    "https://bulk.example/cards 2.json?a=b%20c",
    "cards-3",
]
_SCORES = [None, -0.25, -0.0, 0.0, 0.125, 0.25, 0.25, 0.5]
_NON_COMMANDER_DETAILS = [None, {"commander": None}, {"commander": False}]
_CARD_VALUES = {
    "mana_cost": [
        None,
        "",
        "{X}",
        "{2}{W}{U}",
        "{W/B}",
        "{G/P}",
        "W{1}",
        "{B} // {R}",
        "{u}",
    ],
    "cmc": [None, -1.0, -0.0, 0.0, 0.5, 2.0, 7.5, 1e300],
    "type_line": [
        None,
        "",
        "Legendary Creature — Elf  Elf Scribe",
        "Artifact Creature — Mothkin — Elf",
        "Instant // Land — Mothkin Cave",
        "Land // Sorcery",
        "Artifact",
        "Land",
        "Planeswalker —",
    ],
    "oracle_text": [
        None,
        "",
        "null",
        "Turn this: yield {G}.",
        "Gain a tide mark.\nKeep a TIDE.",
    ],
    "rarity": [None, "common", "mythic", "Rare", "bonus"],
    "released_at": [None, date(2023, 12, 20), date(2024, 1, 31), date(2024, 7, 29)],
    "edhrec_rank": [None, 1, 5, 5, 2**40],
    "set": [None, "abc"],
    "set_name": [None, "First", "Second"],
    "power": [None, "*", "1"],
    "reserved": [None, True, False],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    cards = _cards(rng)
    commanders = _generate_commanders(rng)
    decks = _decks(rng)
    tables = {
        "bulk_manifests": _generate_manifests(rng),
        "card_documents": _generate_documents(rng, cards),
        "oracle_cards": _add_duplicates(rng, cards[:-4]),
        "lookup_responses": _add_duplicates(rng, _generate_responses(rng)),
        "commanders": commanders,
        "commander_lists": _generate_lists(rng, commanders),
        "decks": _add_duplicates(rng, decks[:-5]),
        "deck_cards": _add_duplicates(rng, _generate_deck_lines(rng, decks[5:])),
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables | {"card_swaps": _add_duplicates(rng, _generate_swaps(rng, decks))}


def _add_duplicates(rng: Random, table: list[dict]) -> list[dict]:
    return table + rng.choices(table, k=len(table) // 4)


def _drop_random_keys(rng: Random, record: dict) -> dict:
    return {key: value for key, value in record.items() if rng.random() > 0.04}


def _maybe_corrupt_body(rng: Random, payload: dict, probability: float) -> str | None:
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    body = json.dumps(payload, default=str, **json_options)
    malformed_bodies = [
        None,
        "",
        body[:-1],
        body[: len(body) // 2],
        "<html>\n{}</html>",
    ]
    return rng.choice(malformed_bodies) if rng.random() < probability else body


def _generate_manifests(rng: Random) -> list[dict]:
    oracle_item = {"name": "Oracle Cards", "download_uri": _DOWNLOAD_URIS[1]}
    lower_case = {**oracle_item, "name": "oracle cards"}
    without_uri = {"name": oracle_item["name"]}
    invalid_item_lists = [None, [], [{}], [lower_case], [without_uri, oracle_item]]
    payloads = [{}, *({"data": items} for items in invalid_item_lists)] * 2
    second_item_body = json.dumps({"data": [{"name": None}, oracle_item]})
    return [
        rows.make_manifest(1, body=second_item_body, fetched_at=at(2)),
        rows.make_manifest(2),
        *(
            rows.make_manifest(3 + offset, body=_maybe_corrupt_body(rng, payload, 0.3))
            for offset, payload in enumerate(payloads)
        ),
    ]


def _cards(rng: Random) -> list[dict]:
    names = [
        *COMMANDER_NAMES,
        COMMANDER_NAMES[3],
        None,
        *rng.choices([None, *CARD_NAMES], k=45),
    ]
    cards = []
    for index, name in enumerate(names):
        values = {
            column: rng.choice(choices) for column, choices in _CARD_VALUES.items()
        }
        if index >= len(COMMANDER_NAMES) + 2:
            values["card_details"] = rng.choice(_NON_COMMANDER_DETAILS)
        cards.append(rows.make_card(f"id-{index}", name, leads=True, **values))
    return cards


def _generate_documents(rng: Random, cards: list[dict]) -> list[dict]:
    overrides = [
        *({"legalities": value} for value in (None, {}, {"commander": None})),
        *({"legalities": {"commander": value}} for value in ("banned", "Legal")),
        *({"games": value} for value in (None, [], ["Paper"], ["screen", "paper"])),
        *(
            {"released_at": value}
            for value in ("2024-02-30", "2024-1-5", "2024-01-05 ", "2024")
        ),
        {"oracle_id": None},
        {"oracle_text": "Reworded."},
        {"cmc": 3},
        {"prices": {"name": "nested", "usd": [1, None]}, "Name": "Other key", "": 0},
    ]
    documents = []
    for line_id, card in enumerate(rng.choices(cards[1:], k=400)):
        payload = {"legalities": {"commander": "legal"}, "games": ["paper"], **card}
        if rng.random() < 0.5:
            payload = _drop_random_keys(rng, payload | rng.choice(overrides))
        download_idx = rng.randrange(len(_DOWNLOAD_URIS))
        columns = {
            "download_uri": _DOWNLOAD_URIS[download_idx],
            "exported_at": at(24 * download_idx + rng.choice([0, 0, 0, 24])),
            "body": _maybe_corrupt_body(rng, payload, 0.1),
        }
        documents.append(rows.make_document(line_id, {}, **columns))
    return documents


def _generate_entry(rng: Random) -> dict:
    entry = {
        "name": rng.choice([None, *CARD_NAMES[: rng.choice([9, len(CARD_NAMES)])]]),
        "sanitized": rng.choice([None, "slug"]),
        "num_decks": rng.choice([None, -5, 0, 57, 900]),
        "potential_decks": rng.choice([None, -1, 0, 3, 800, 800]),
        "synergy": rng.choice(_SCORES),
        "cmc": rng.choice([None, 2.0]),
        "type_line": rng.choice([None, "Land"]),
    }
    return _drop_random_keys(rng, entry)


def _generate_list_body(rng: Random, header: str | None) -> dict:
    if header is None:
        price = rng.choice([None, {}, {"low": 1, "median": 2.5}])
        statistics = {
            "name": "N",
            "rank": rng.randrange(9),
            "deck_price": price,
            "more": [1],
        }
        counts = {
            "land": 36,
            "creature": [None, -1, 0, 1, 2, 2, 62, 63, 64][statistics["rank"]],
        }
        return _drop_random_keys(rng, {**statistics, "type_counts": counts})
    title = header.replace("_", " ").title()
    sections = rng.choice(
        [[title], [title], [title.upper(), "Surprise"], [title + " "], []]
    )
    return {
        section: rng.choice([None, [], *[[_generate_entry(rng) for _ in range(5)]] * 5])
        for section in sections
    }


def _generate_responses(rng: Random) -> list[dict]:
    headers = {list_type.field: list_type.header for list_type in STANDARD_LISTS}
    fields = [STATISTICS_FIELD, *headers, "something_else"]
    responses = []
    for run_id, name, field in product(
        [1, 4, 9], [*COMMANDER_NAMES[:-1], "Nobody"], fields
    ):
        for attempt in range(rng.choice([0, 1, 1, 1, 1, 2, 3, 4])):
            columns = {
                "run_id": run_id,
                "attempt": attempt + rng.choice([1, 1, 1, 1, 2]),
                "requested_at": at(
                    run_id + rng.randrange(-8, 8) / 2 + attempt**2 / 3600
                ),
                "http_status": rng.choice([None, 404, 429, 503, *[200] * 16]),
                "body": _maybe_corrupt_body(
                    rng, _generate_list_body(rng, headers.get(field)), 0.1
                ),
            }
            responses.append(
                rows.make_response(len(responses), name, field, {}, **columns)
            )
    return responses


def _generate_commanders(rng: Random) -> list[dict]:
    id_name_pairs = [
        (f"id-{index}", name) for index, name in enumerate(COMMANDER_NAMES)
    ]
    id_name_pairs += [("id-gone", DEFAULT_COMMANDER), ("id-3", "Renamed")]
    id_name_pairs += rng.sample(id_name_pairs, 3)
    return [
        rows.make_commander(f"row-{index}", *pair)
        for index, pair in enumerate(id_name_pairs)
    ]


def _generate_lists(rng: Random, commanders: list[dict]) -> list[dict]:
    parent_ids = [row["row_id"] for row in commanders if row["oracle_id"] != "id-5"] + [
        "row-gone"
    ]
    lists = [
        (kind.field, kind.header)
        for kind in STANDARD_LISTS
        if kind.header != "enchantments"
    ]
    lists += [("top_lands", "creatures"), ("top_cards", "top_cards_")]
    return [
        {
            "parent_id": parent_id,
            "field": field,
            "header": header,
            "list_idx": index,
            **_generate_entry(rng),
        }
        for parent_id, (field, header) in product(parent_ids, lists)
        for index in range(rng.choice([0, 2, 5, 9]))
    ]


def _generate_time_near_midnight(rng: Random) -> datetime:
    return at(rng.randrange(0, 8000, 24) - rng.randrange(2))


def _decks(rng: Random) -> list[dict]:
    commanders = [
        None,
        "Nobody",
        *COMMANDER_NAMES,
        *[COMMANDER_NAMES[0]] * 10,
        *[COMMANDER_NAMES[1]] * 4,
    ]
    return [
        rows.make_deck(
            deck_id,
            rng.choice(commanders),
            owner_id=rng.choice([None, *[-1] * 8, *range(24)]),
            theme=rng.choice([None, None, "", "tides", "embers"]),
            saved_at=_generate_time_near_midnight(rng) if rng.random() < 0.9 else None,
        )
        for deck_id in [*range(-20, 180), 2**62, *range(180, 190)]
    ]


def _generate_deck_lines(rng: Random, decks: list[dict]) -> list[dict]:
    base_cards = rng.sample(CARD_NAMES, 22)
    lines = []
    for deck in decks:
        near_duplicate = base_cards[rng.randrange(3) :] + rng.sample(
            CARD_NAMES, rng.randrange(4)
        )
        staples = rng.sample(base_cards[-7:], 6)
        custom_cards = staples + rng.sample(
            [None, *CARD_NAMES], rng.choice([0, 5, 12, 20])
        )
        for name in rng.choice(
            [[None], near_duplicate, near_duplicate, *[custom_cards] * 7]
        ):
            commander = deck["commander_name"]
            if rng.random() < 0.03:
                commander = rng.choice([None, *COMMANDER_NAMES])
            (line,) = rows.make_deck_lines(deck["deck_id"], commander, [name])
            lines.append({**line, "quantity": rng.choice([None, -1, 0, 1, 1, 1, 9])})

    # Add two entire collections submitted as decks, and one heavily duplicated line.
    collection = [*CARD_NAMES[::2], *(f"Bulk {number}" for number in range(MAX_ITEMS))]
    first, second, third = [
        deck for deck in decks if deck["commander_name"] == COMMANDER_NAMES[0]
    ][:3]
    for deck, names in (
        (first, collection),
        (second, collection[3:]),
        (third, CARD_NAMES[:1] * 2000),
    ):
        lines += rows.make_deck_lines(deck["deck_id"], deck["commander_name"], names)
    return lines + rows.make_deck_lines(999, None, [None])


def _generate_swaps(rng: Random, decks: list[dict]) -> list[dict]:
    return [
        rows.make_swap(
            swap_id,
            rng.choice(decks)["deck_id"],
            *rng.choices([None, *CARD_NAMES], k=2),
        )
        for swap_id in range(300)
    ]
