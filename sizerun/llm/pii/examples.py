"""Generate synthetic training examples by injecting random PII into unlabelled corpus text.

The values cover many formats that strict patterns miss, plus similar-looking non-PII values as hard
negatives. In a template, `#` is a digit, `%` a number up to 255, `W` a corpus word, `X` a
hexadecimal digit, `Y` an uppercase letter or digit, `Z` any letter or digit, and a backslash
escapes the next character.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from sizerun.llm.pii.patterns import Span, find_pattern_spans
from sizerun.llm.pii.tagger import LabelledText

_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.com",
        "W_W#@W-W.net",
        "W+W@W.co.uk",
        "W @ W.com",
        "W[at]W[dot]com",
        "W.W [at] W [dot] org",
        "W(at)W.de",
        "W.## (at) W (dot) net",
        "W at W dot com",
        "W.W at W dot org",
        "W AT W DOT com",
    ),
    "ip": (
        "%.%.%.%",
        "192.168.%.%",
        "10.#.#.%",
        "%[.]%[.]%[.]%",
        "2001:db8:XXXX::XXXX:XXX",
        "XXXX:XXXX:XXX:XXXX:XXXX:XX:XXXX:XXXX",
        "fe80::XXXX:XXXX:XXXX:XXXX",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+# ### ### ####",
        "+1-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
        "1-8##-###-####",
    ),
    "national_id": ("###-##-####",),
    "iban": ("DE## #### #### #### #### ##", "GB##YYYY##############", "FR" + "#" * 25),
    "secret": (
        "X" * 32,
        "X" * 40,
        "AKIA" + "Y" * 16,
        "ghp_" + "Z" * 36,
        "sk-" + "Z" * 32,
    ),
}

_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "##.##",
    "#,###",
    "###,###,###",
    "$##.##",
    "$#,###.##",
    r"##\%",
    "20##-0#-1#",
    "##/##/20##",
    "##.##.19##",
    "##:##",
    "##:##:##",
    "20##-0#-2# 1#:##:##",
    "19##-20##",
    "v#.#.#",
    "version #.##.#",
    "version #.",
    "pp. ###-###",
    "(19##)",
    "[##]",
    "No. #######",
    "ISBN 978-#-###-#####-#",
    "## ## ##",
    "#.#####",
    "-##.####, ##.####",
    "+#.#",
    "###x###",
    "W#",
    "W-##",
    "@W",
    "W.com",
    "https://www.W.org/W/###",
    "W_W.txt",
    "at W",
    "W at W",
    "CC B\\Y-NC 4.0.",
    "YYY-###",
    "W = #",
)

_PREFIX_SUFFIX_PAIRS = (
    *[("", "")] * 12,
    ("", "."),
    ("", ","),
    ("", "."),
    ("", "!!"),
    ("", ";"),
    ("(", ")"),
    ('"', '"'),
    ("<", ">"),
    ("W: ", ""),
    ('W = "', '"'),
    ("W=", ""),
    ("| ", " |"),
    ("", "***"),
    ("", r"\#\#\#"),
    ("", r"\%\%\%"),
    ("", "$$$"),
    ("", "&&&"),
)

_ALPHABETS = {
    "#": string.digits,
    "X": "0123456789abcdef",
    "Y": string.ascii_uppercase + string.digits,
    "Z": string.ascii_letters + string.digits,
}

# PII-free prose, so that the tagger sees negative examples even when the corpus has little text.
_PLAIN_PROSE = (
    "Please write to our office or call us at any time; we're happy to help. The quick brown fox "
    "jumps over the lazy dog (and doesn't look back). Contact: the Customer Service team, by mail "
    'or phone.\nHer card was declined, so she asked, "Why?" NOTE: THE SERVER IS DOWN! Meet me at '
    "the station at noon, on the dot. Well-known companies and organisations publish their "
    "addresses on the net - see chapter two for a complete, up-to-date list of responsibilities."
)

_POSSIBLE_PII = re.compile(r"[0-9@]")


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[LabelledText]:
    """Generate `count` labelled snippets from the excerpts, most containing one PII value.

    Pattern matches found in the excerpts are also injected as values. Other words containing a
    digit or an at sign are dropped because their label is unknown.
    """
    rng = Random(seed)
    word_lists = (
        [word for word in text.split(" ") if word and not _POSSIBLE_PII.search(word)]
        for text in (*excerpts, *[_PLAIN_PROSE] * (1 + len(excerpts) // 8))
    )
    passages = [words for words in word_lists if words]
    filler_words = [
        word
        for words in passages
        for word in words
        if re.fullmatch("[a-z]{2,12}", word)
    ]
    corpus_pii = [
        (kind, text[start:end])
        for text in excerpts
        for kind, start, end in find_pattern_spans(text)
    ]

    def render_template(template: str) -> str:
        def replace_placeholder(match: re.Match) -> str:
            if match[0] == "%":
                return str(rng.randrange(256))
            return match[1] or rng.choice(_ALPHABETS.get(match[0], filler_words))

        return re.sub(r"\\(.)|[#%WXYZ]", replace_placeholder, template)

    def generate_example() -> LabelledText:
        words = rng.choice(passages)
        insert_at = rng.randrange(len(words))
        context_start = max(insert_at - rng.randrange(7), 0)
        before = "".join(f"{word} " for word in words[context_start:insert_at])
        after = "".join(
            f" {word}" for word in words[insert_at : insert_at + rng.randrange(7)]
        )
        prefix, suffix = map(render_template, rng.choice(_PREFIX_SUFFIX_PAIRS))
        draw = rng.random()
        if draw < 0.4:
            kind = None
            value = render_template(rng.choice(_NON_PII_TEMPLATES))
        elif draw < 0.45 and corpus_pii:
            kind, value = rng.choice(corpus_pii)
        else:
            (kind,) = rng.choices(
                list(_PII_TEMPLATES),
                [2 + len(templates) for templates in _PII_TEMPLATES.values()],
            )
            value = render_template(rng.choice(_PII_TEMPLATES[kind]))
        parts = before + prefix, value, suffix + after
        before, value, after = map(str.upper, parts) if rng.random() < 0.04 else parts
        spans = [Span(kind, len(before), len(before + value))] if kind else []
        return LabelledText(before + value + after, spans)

    return [generate_example() for _ in range(count)]
