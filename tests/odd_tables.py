"""Small edge-case input tables with invalid records, ties and boundary values.

All rows, names and corrupted messages are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import make_event

DAYS = [
    "2024-02-29",
    "2024-03-31",
    "2024-12-31",
    "2025-01-01",
    "2025-02-28",
    "2025-03-17",
    "2025-03-23",
]
TIME_SUFFIXES = [
    "",
    "T00:00:00",
    "T00:30:00Z",
    " 01:00:00.000001",
    "T09:59:30.500000",
    "T10:00:30.500",
    "T23:30:00-05:00",
    "T01:15:00.123456+05:30",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "hier",
    "2024-02-30T10:00:00",
    "22/01/2024 18:30",
    "2024",
    "2024-1-5",
]
AMOUNTS = [
    10.0,
    10.0,
    20.0,
    19.995,
    1.005,
    2.675,
    0.004,
    50.0,
    499.99,
    1000.0,
    123456.78,
]
INVALID_AMOUNTS = [None, 0.0, -5.005, math.nan, math.inf]
CUSTOMERS = [7, 7, 7, 7, 1, 2, 3, 4, 5, 9_000_000_000, None]
PRODUCTS = [9, 10, 11, 100, 101, 102, 555, None]
NAMES = [
    "Théière",
    "Théière",
    "théière ",
    'Bol "bleu"\n\\',
    "🌿" * 25,
    "Ｚ",
    "",
    None,
]
CATEGORIES = ["Cuisine", "CUISINE", "Jardin", " ", "", None]

MALFORMED_MESSAGES = [
    None,
    b"",
    b"{}",
    b"null",
    b"plain text",
    b"\xff\xfe\x00",
    b'{"vente_id": 1, "montant": 5.0, "pays": "\xe9"}',
    b'{"vente_id": 1, "montant": 5.0, "pays": "cut of',
    b'{"vente_id": 1, "montant": 5.0} and more',
    b'[{"vente_id": 1, "montant": 5.0}]',
    b'{"vente_id": "V-1", "montant": 5.0}',
    b'{"vente_id": 1180591620717411303424, "montant": 5.0}',
    b'{"vente_id": 1, "Montant": 5.0}',
    b'{"vente_id": 1, "montant": "12,50", "remise": "aucune", "canal": null}',
    b' { "montant" : 18.0 , "vente_id" : 2, "quantite": 1.5, "produit_id": true }\n',
    b'{"vente_id": 3, "montant": 7, "quantite": 8589934592, "livraison": {"pays": "X"}}',
    b'{"vente_id": 4, "montant": 1e2, "pays": 12, "canal": "web", "remise": 0.25, "tags": [1]}',
]


def _make_edge_case_event(choice) -> dict:
    valid_timestamp = choice(DAYS) + choice(TIME_SUFFIXES)
    return make_event(
        vente_id=choice([None, *range(1, 12)]),
        client_id=choice(CUSTOMERS),
        produit_id=choice(PRODUCTS),
        timestamp=choice([valid_timestamp] * 7 + [choice(INVALID_TIMESTAMPS)]),
        quantite=choice([1, 1, 2, 3, 0, -1, None]),
        montant=choice(AMOUNTS * 2 + INVALID_AMOUNTS),
        client_nom=choice(["Ana", None]),
        produit_nom=choice(NAMES),
        categorie=choice(CATEGORIES),
        pays=choice(["Nordie", "nordie", "Sudie", None]),
        segment=choice(["Foyer", "Artisan", "", None]),
    )


def _encode(sale: dict) -> bytes:
    amount = sale["montant"]
    if amount is not None and not math.isfinite(amount):
        sale = sale | {"montant": json.dumps(amount)}
    return json.dumps(sale).encode()


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the five input tables deterministically from a fixed seed."""
    rng = random.Random(11)
    choice = rng.choice

    events = [_make_edge_case_event(choice) for _ in range(300)]
    events += events[:10] + [dict.fromkeys(make_event())] * 3
    events += [
        make_event(client_id=2, timestamp=f"2025-03-17T10:00:{s:02}")
        for s in range(0, 45, 5)
    ]
    bronze = []
    for i, sale in enumerate(events):
        received_at = datetime.fromisoformat(choice(DAYS)).replace(
            hour=choice([0, 11, 23]), tzinfo=UTC
        )
        lineage = {
            "kafka_timestamp": received_at,
            "partition": i % 3,
            "offset": i // 3,
            "date_ingestion": received_at + timedelta(minutes=choice([2, 60, 600])),
            "jour": choice([received_at.date()] * 5 + [None]),
        }
        bronze += [sale | lineage] * choice([0, 2, 3] + [1] * 20)

    payloads = [
        _encode(_make_edge_case_event(choice)) for _ in range(200)
    ] + MALFORMED_MESSAGES
    rng.shuffle(payloads)
    messages = []
    for i, payload in enumerate(payloads):
        hours = 6 * i - choice([0, 0, 30])
        received_at = datetime(2025, 4, 20, tzinfo=UTC) + timedelta(hours=hours)
        record_id = {"partition": i % 4, "offset": 100 + i // 4}
        messages += [{"value": payload, "timestamp": received_at} | record_id] * choice(
            [2] + [1] * 9
        )

    order_times = [
        datetime(2025, 7, 1, tzinfo=UTC),
        datetime(2025, 8, 31, 23, 0, 0, 120000, UTC),
    ]
    orders = [
        {
            "commande_id": 10**10 + i,
            "vente_id": i % 5 + 1,
            "client_id": choice(CUSTOMERS),
            "produit_id": choice(PRODUCTS),
            "timestamp": choice([*order_times, None]),
            "quantite": choice([1, 3, 0, -1, None]),
        }
        for i in range(80)
    ]
    customers = [
        {
            "id": id_,
            "nom": choice(NAMES),
            "pays": choice(["Nordie", None]),
            "segment": "Foyer",
        }
        for id_ in (1, 2, 3, 7, 8, 9_000_000_000)
    ]
    prices = {
        9: 10.0,
        10: 1.005,
        11: 0.835,
        100: None,
        101: math.nan,
        102: 0.0,
        103: 4.5,
    }
    products = [
        {
            "id": id_,
            "nom": choice(NAMES),
            "categorie": choice(CATEGORIES),
            "prix": price,
        }
        for id_, price in prices.items()
    ]
    return {
        "ventes_stream": bronze,
        "ventes_messages": messages,
        "commandes": orders,
        "clientele": customers,
        "produits": products,
    }
