"""A small edge-case dataset with many ties, duplicates, nulls and malformed values.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import START_TIME, feed_lines, write_tables

NAMES = (
    None,
    "",
    " ",
    "?!",
    "Two Bras",
    "ÉTÉ bra",
    "ébra",
    "bra_x",
    "𝐀bra",
    "🌸bra",
    "Silk Robe",
    "G.String 2-Pack",
    "Gxstring",
    "Crème Wrap (multiway)",
    'Say "Thong", \\N',
    "Tank\r\ntop",
    "Nova Lace Demi Bra",
    "nova  lace, demi bra!",
    "Demi Nova Lace Bra",
    "New Nova Lace Demi Bra",
    "New Luxe Nova Lace Demi Bra",
    "Luxe\xa0Nova Lace Demi Bra",
    "Push Up Bikini Top",
    "Nova Lace Demi Bra",
    "Nova Lace Demi Bra",
    "High",
)
BRANDS = (
    None,
    "",
    " ",
    "Acme Loom",
    " ACME LOOM ",
    "acme-loom",
    "\tAcme Loom",
    "acme lom",
    "acme lm",
    "acm lm",
    "acmé loom",
    "acme l🌸om",
    "Acme Loom Petite",
    "s",
    "Other Works",
    "othr",
    "Acme Loom",
)
RETAILERS = (
    None,
    "",
    "Shop A",
    "Shop A",
    "SHOP A",
    "Shop A ",
    "Shop, B",
    "Ｓhop",
    "🌸 Shop",
)
DESCRIPTIONS = (
    None,
    "",
    "necklace",
    "LACE and cotton",
    "waist band",
    "high waist, mesh",
    "2-in-1 velvet",
    'line\nbreak, \\ and "quotes" ++ silk',
    "lacé",
    "word " * 500 + "embroidery",
    "82% nylon",
)
COLORS = (
    None,
    "",
    "Rose Gold",
    "Heathered Grey",
    "Gray",
    " NUDE ",
    "Écru",
    "Black/Blue",
    "ox",
)
SIZES = (
    "32A",
    "34B",
    "34b",
    "36 C",
    "38D/DD",
    "40B",
    "42B",
    "42D",
    "42d",
    "44B",
    "44DD",
    "46B",
    "48H",
    "48h",
    "33B",
    "34/36",
    "2",
    "4",
    "7",
    "12",
    "13",
    "XL",
    "2X Plus",
    "22 Plus",
    "32Plus",
    "",
    "Womens X-Large 16",
    "32DD (E)",
    "(a",
    "b) 42C",
    "042D",
    "US42",
    "4006381333931",
    "３４Ｂ",
)
NUMBERS = (
    None,
    "",
    "40",
    "40.00",
    " 39.5\t",
    "+.5",
    "5.",
    "0",
    "-0",
    "-1",
    "$30",
    "4,5",
    "NaN",
    "12d",
    "Infinity",
    "1e2",
    "3.1E19",
    "1000000",
    "1000000.01",
    "2",
    "3",
    "4.5",
    "5",
    "900",
    "40\n\n",
)
CATEGORIES = (None,) * 10 + ("", "Bras", "Bras", "bras", "Bralette", "Other", "Panties")
OFFERS = (None, -(2**63), -5, 0, 2**63 - 1, *range(1, 70))

ALIASES = (
    ("acme loom", "Acme Loom", ""),
    ("acme-loom", "Acme Loom", ""),
    ("acme loom petite", "Acme Loom", "Petite"),
    ("s", "Other Works", ""),
    ("other work", "Other Works", "Classic"),
)
DRAFT_RULES = (
    ("category", "g.string", "Panties"),
    ("category", "BRAS", "Bras"),
    ("category", "bras", "Tops"),
    ("category", "(multiway)", "Bras"),
    ("category", "?!", "Odd"),
    ("category", " ", "Blank"),
    ("category", "crème", "Dairy"),
    ("category", None, "None"),
    ("category", "robe", None),
    ("subcategory", "2-in-1", "Convertible"),
    ("subcategory", "silk", "Silk"),
    ("subcategory", "++", "Plus"),
    ("subcategory", "\\", "Slash"),
    ("subcategory", "", "Empty"),
    ("color", "écru", "white"),
    ("color", "x", "odd"),
    ("color", "ud", "neutral"),
    ("color", "gray", "grey"),
    ("fabric", "silk", "Silk"),
    (None, "silk", "Silk"),
)

# Lines that are not a single JSON object or array of objects, or that contain no records.
MALFORMED_LINES = (
    "",
    "  ",
    "[]",
    " [ ] ",
    "null",
    "12",
    '"text"',
    "[1]",
    "[null]",
    "[[{}]]",
    '[{"mrp":1},2]',
    '{"mrp":1} junk',
    '{"mrp":1}{"mrp":2}',
    '{"mrp":1},{"mrp":2}',
    '[{"mrp":1}],[]',
    '{"mrp":1}]',
    '{"mrp":01}',
    '{"mrp":1.}',
    '{"mrp":-}',
    "{'mrp':1}",
    "{mrp:1}",
    "{1:2}",
    '{"product_name":"Bra',
    '{"mrp":tru}',
    '{"x":"\\q"}',
    "crawler restarted",
)


def write_awkward_tables(folder: Path, seed: int = 0) -> str:
    """Write the edge-case tables to `folder` and return its path."""
    rng = random.Random(seed)
    listing_records = _with_duplicates(rng, [_random_record(rng) for _ in range(420)])
    ids = rng.sample(range(-500, 10**6), len(listing_records) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    listings = [
        {"listing_id": listing_id, **record}
        for listing_id, record in zip(ids, listing_records, strict=True)
    ]

    update_records = (
        _with_duplicates(rng, [_random_record(rng, first_day=12) for _ in range(220)])
        + listing_records[:15]
    )
    updates = [
        _random_update(rng, update_id, record)
        for update_id, record in zip(
            rng.sample(range(10**4), len(update_records)), update_records, strict=True
        )
    ]
    return write_tables(
        folder,
        listings=listings,
        listing_updates=_with_duplicates(rng, updates),
        feed_lines=feed_lines(
            [
                *(_random_json_line(rng, row) for row in listing_records[:150] * 2),
                *MALFORMED_LINES,
            ]
        ),
        brand_aliases=ALIASES,
        draft_rules=[(100 - index, *rule) for index, rule in enumerate(DRAFT_RULES)],
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_record(rng: random.Random, first_day: int = 0) -> dict:
    offered_sizes = rng.choices(SIZES, k=rng.randint(1, 14))
    available_sizes = rng.sample(offered_sizes, rng.randint(0, len(offered_sizes))) + [
        "50J"
    ] * (rng.random() < 0.1)
    separator = rng.choice((", ", ",", ",\n\t", " , "))
    scraped_at = START_TIME + timedelta(
        days=rng.randint(first_day, first_day + 16),
        hours=rng.choice((0, 0, 9)),
        microseconds=rng.choice((0, 0, -1)),
    )
    pre_epoch_timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    return {
        "product_name": rng.choice(NAMES),
        "brand_name": rng.choice(BRANDS),
        "retailer": rng.choice(RETAILERS),
        "description": rng.choice(DESCRIPTIONS),
        "color": rng.choice(COLORS),
        "total_sizes": separator.join(offered_sizes) if rng.random() < 0.93 else None,
        "available_size": (
            separator.join(available_sizes) if rng.random() < 0.9 else None
        ),
        "mrp": rng.choice(NUMBERS),
        "rating": rng.choice(NUMBERS),
        "review_count": rng.choice(NUMBERS),
        "category": rng.choice(CATEGORIES),
        "subcategory": rng.choice((None,) * 8 + ("", "Silk")),
        "page_url": rng.choice((None, "", "https://shop.example/p/1")),
        "offer_id": 1 if rng.random() < 1 / 3 else rng.choice(OFFERS),
        "scraped_at": rng.choices((scraped_at, None, pre_epoch_timestamp), (30, 1, 1))[
            0
        ],
    }


def _random_update(rng: random.Random, update_id: int, record: dict) -> dict:
    delay = timedelta(
        hours=rng.choice((0, 1, 24, 48, 200)), microseconds=rng.choice((0, 0, 1, -1))
    )
    return {
        "update_id": update_id,
        **record,
        "is_removed": rng.choice((None, False, False, False, False, True)),
        "received_at": max(record["scraped_at"] or START_TIME, START_TIME) + delay,
    }


def _random_json_line(rng: random.Random, record: dict) -> str:
    """Serialize a record as a JSON line with random formatting and an occasional extra field."""
    entries = [
        (key, value if isinstance(value, int | None) else str(value))
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    ]
    if rng.random() < 0.3:
        entries.append(
            rng.choice(
                (
                    ("weight", 1),
                    ("weight", 1.5),
                    ("serial", 2**63),
                    ("Color", "x"),
                    ("on promo", True),
                    ("a.b", [1, "2"]),
                    ("shipping", {"days": 2}),
                    ("mixed", True),
                    ("mixed", "true"),
                    ("never", None),
                )
            )
        )
    rng.shuffle(entries)
    text = json.dumps(dict(entries), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.5:
        text = (
            text.replace('"40.00"', "40.00")
            .replace('"1e2"', "1e2")
            .replace('"40"', "40")
        )
    return rng.choice((text, text, f" {text} ", f"[{text}]", f"[ {text}, {{}} ]"))
