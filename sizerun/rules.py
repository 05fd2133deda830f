"""Declarative business rules for the catalog.

Each rule table maps a label to its match criteria. Tables are ordered and the first match wins.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Self

RuleTable = Mapping[str, Sequence[str]]

SMALL, MEDIUM, LARGE, EXTRA_LARGE = SIZE_GROUPS = (
    "Small",
    "Medium",
    "Large",
    "Extra Large",
)
NOT_BRA = "Not Bra"
UNKNOWN_SIZE = "Unknown"

# Column name prefix for each size group.
SIZE_GROUP_PREFIXES = {
    SMALL: "small",
    MEDIUM: "medium",
    LARGE: "large",
    EXTRA_LARGE: "xl",
}

# Availability statuses, from worst to best.
SANCTION, WARNING, OK = STATUSES = ("Sanction", "Warning", "OK")

BRAS = "Bras"
OTHER_CATEGORY = "Other"
UNKNOWN_COLOR = "unknown"

# Inclusive band range for each size group. The band is the first number in a size.
SIZE_BANDS = {SMALL: (30, 32), MEDIUM: (34, 36), LARGE: (38, 40), EXTRA_LARGE: (42, 46)}

# Fallback regexes for sizes not classified by band. Each must match the entire cleaned size.
SIZE_PATTERNS = {
    NOT_BRA: ("[A-Za-z]+", "[6-9]+"),
    SMALL: ("[1-5]",),
    MEDIUM: ("1[0-4]",),
    EXTRA_LARGE: (
        "(?i:[2-4][0-6]Plus)",
        "(?i:[1-3]X(?:Apparel|Plus)?)",
        "(?i:Womens?X(?:Large)?[0-9]*)",
        "48H",
    ),
}

# Dress sizes, and the categories in which they are invalid.
DRESS_SIZES = ("2", "4", "10", "12", "14")
BAND_SIZED_CATEGORIES = (BRAS, "Bralette")

# Product name keywords for each category.
CATEGORY_KEYWORDS = {
    BRAS: ("bra", "push-up", "plunge", "demi", "balconette", "multi-way", "bralette"),
    "Tops": ("bandeau", "bralette"),
    "Panties": (
        "hipster",
        "cheeky",
        "cheekster",
        "boyshort",
        "thong",
        "hiphugger",
        "boybrief",
        "v-string",
        "shortie",
        "brief",
        "panty",
        "hipkini",
        "cheekini",
        "tanga",
        "high cut briefs",
    ),
    "Bikinis": ("bikini", "vikini", "v kini"),
    "Sleepwear and Lingerie": (
        "slip",
        "chemise",
        "babydoll",
        "teddy",
        "romper",
        "camisole",
        "bodysuit",
        "bustier",
        "garter belt",
    ),
    "Tops Sport": (
        "legging",
        "short",
        "shorts",
        "jogger",
        "tank",
        "top",
        "hoodie",
        "tee",
        "shirt",
        "camisole",
        "crop",
        "sports bra",
    ),
}

# Product name or description keywords for each material or style (subcategory).
STYLE_KEYWORDS = {
    "Seamless": ("seamless",),
    "Lace": ("lace",),
    "Mesh": ("mesh",),
    "Crochet": ("crochet",),
    "Embroidered": ("embroidered", "embroidery"),
    "Ruched": ("ruched",),
    "High-Waist": ("high-waist", "high waist"),
    "Low-Rise": ("low-rise", "low rise"),
    "Mid-Rise": ("mid-rise", "mid rise"),
    "Adjustable": ("adjustable",),
    "Push-Up": ("push-up", "push up"),
    "Padded": ("padded",),
    "Unlined": ("unlined",),
    "Wireless": ("wireless",),
    "Nylon": ("nylon",),
    "Spandex": ("spandex",),
    "Cotton": ("cotton",),
    "Satin": ("satin",),
    "Polyamide": ("polyamide",),
    "Elastane": ("elastane",),
}

# Shades in each color family.
COLOR_SHADES = {
    "red": ("red", "ruby", "crimson", "candy apple"),
    "blue": ("blue", "navy", "cerulean", "indigo", "aqua", "cobalt"),
    "green": ("green", "teal", "jade", "mint", "basil", "olive"),
    "yellow": ("yellow", "gold", "lemon", "chartreuse"),
    "pink": ("pink", "fuchsia", "mauve", "rose", "bubblegum"),
    "purple": ("purple", "violet", "lavender", "plum", "amethyst"),
    "orange": ("orange", "peach", "coral", "apricot", "cinnamon"),
    "brown": ("brown", "taupe", "chocolate", "bronze", "cappuccino"),
    "black": ("black", "charcoal", "ebony"),
    "white": ("white", "ivory", "cream"),
    "grey": ("grey", "silver", "smokey", "slate"),
    "multi": ("multi",),
}

# Crawled aliases for each (brand, sub-brand), used when no alias table is provided.
BRAND_SPELLINGS = {
    ("American Eagle", "Aeo"): ("aeo",),
    ("American Eagle", "Aerie"): ("aerie",),
    ("Calvin Klein", ""): (
        "calvin klein",
        "calvin-klein",
        "ref=w_bl_sl_l_ap_ap_web_2586685011?ie=utf8&node=2586685011&field-lbr_brands_browse-bin=calvin+klein",
    ),
    ("Calvin Klein", "Modern Cotton"): ("calvin klein modern cotton",),
    ("Calvin Klein", "Performance"): ("calvin klein performance",),
    ("Hanky Panky", ""): ("hanky panky", "hanky-panky", "hankypanky"),
    ("Lucky Brand", "Lucky-Brand"): ("lucky-brand",),
    ("Nordstrom", ""): ("nordstrom lingerie",),
    ("Topshop", "Us Top Shop"): ("us topshop",),
    ("Vanity Fair", ""): ("vanity fair",),
    ("Victoria's Secret", ""): ("victoria's secret", "victorias-secret"),
    ("Victoria's Secret", "Pink"): ("victoria's secret pink",),
    ("Wacoal", ""): (
        "wacoal",
        "s",
        "ref=w_bl_sl_l_b_ap_web_2603426011?ie=utf8&node=2603426011&field-lbr_brands_browse-bin=wacoal",
    ),
    ("Wacoal", "b-temptd"): (
        "b-temptd",
        "ref=w_bl_sl_l_b_ap_web_2586451011?ie=utf8&node=2586451011&field-lbr_brands_browse-bin=b.tempt%27d",
    ),
    ("Wacoal", "b.tempt'd"): ("b.tempt'd", "b.tempt'd by wacoal"),
}


@dataclass(frozen=True)
class CatalogRules:
    """Configuration for classifying and scoring listings.

    Attributes:
        sanction_below: In-stock percentage below which a listing gets the Sanction status.
        warning_below: In-stock percentage below which an unsanctioned listing gets a Warning.
        max_review_count: Review counts above this are treated as parse errors and set to null.
        clean_lists: Normalize both size lists the same way before scoring, so that whitespace,
            case, duplicates and empty lists don't distort availability.
        whole_word_colors: Match shades as whole words, so "Heathered Grey" doesn't match "red".
    """

    size_bands: Mapping[str, Sequence[int]] = field(default_factory=SIZE_BANDS.copy)
    size_patterns: RuleTable = field(default_factory=SIZE_PATTERNS.copy)
    category_keywords: RuleTable = field(default_factory=CATEGORY_KEYWORDS.copy)
    style_keywords: RuleTable = field(default_factory=STYLE_KEYWORDS.copy)
    color_shades: RuleTable = field(default_factory=COLOR_SHADES.copy)
    dress_sizes: Sequence[str] = DRESS_SIZES
    band_sized_categories: Sequence[str] = BAND_SIZED_CATEGORIES
    sanction_below: int = 30
    warning_below: int = 50
    max_review_count: float = 1_000_000
    clean_lists: bool = False
    whole_word_colors: bool = False

    def __post_init__(self) -> None:
        if self.sanction_below > self.warning_below:
            raise ValueError("sanction_below must not exceed warning_below")
        ranges = sorted(map(tuple, self.size_bands.values()))
        if any(lower[1] >= higher[0] for lower, higher in pairwise(ranges)):
            raise ValueError("size_bands must not overlap")
        for name in (
            "size_patterns",
            "category_keywords",
            "style_keywords",
            "color_shades",
        ):
            for label, entries in getattr(self, name).items():
                if isinstance(entries, str) or not entries or not all(entries):
                    raise ValueError(
                        f"{name}[{label!r}] must be a list of non-empty strings"
                    )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load rules from a JSON file, using the defaults for any omitted attributes."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_RULES = CatalogRules()
