"""Labelled training data for the default tagger. It is entirely synthetic, with no real PII.

In a template, ``#`` is a digit, ``N`` a number up to 255, ``W`` a word, ``S`` a short word, ``H``
up to four hexadecimal digits and ``K`` eight random uppercase letters or digits, as in an API key.
"""

import random
import string

from starmart.llm.tagger import TRAINING_CHARS, Span

PII_TEMPLATES = {
    "email": (
        *(
            "W@W.S",
            "W.W@W.S",
            "WN@W.S.S",
            "W_W@W-W.S",
            "W.N@W#.W.S",
            "S.W+W@W.W.S",
            "W-W##@W#.S",
        ),
        *("W[at]W[dot]S", "W.W(at)W.S", "W [at] W [dot] S"),
    ),
    "ip": ("N.N.N.N", "#.##.N.N", "N.N.#.#", "H:H:H:H:H:H:H:H", "####:H::H:H"),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "#" * 16,
        "#### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+###########", "+## # ## ## ## ##"),
        *("(###) ###-####", "###-###-####", "###.###.####", "#-###-###-####"),
    ),
    "ssn": ("###-##-####",),
}

# Strings that look like PII but are not.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "N",
        "####",
        "######",
        "########",
        "N%",
        "$N.##",
        "#,###",
        "##,###,###",
        "#.#####",
    ),
    *(
        "#.#",
        "#.#.#",
        "v#.##.N",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "(####)",
    ),
    *(
        "##:##",
        "##:##:##",
        "[N]",
        "N-N",
        "N N N",
        "S-####",
        "WN",
        "W-W",
        "W'S",
        "W_W",
        "(W)",
        "@W",
    ),
    *(
        "W.S",
        "www.W.S",
        "https://W.W.S/W/N",
        "W=HHHHHH",
        'W = "HHHHHHHHHHH"',
        "HHHHHHHHHH",
        "KKK",
    ),
    *(
        "H######HH########HH",
        "W=##H#######H##",
        "HH-H-H-H-HHH",
        "W::W",
        "|",
        "+N",
        "W###",
        "W%%%",
    ),
)

_PUNCTUATION = ("",) * 20 + (
    ".",
    ".",
    ".",
    ",",
    ",",
    ",",
    ":",
    "!!",
    "?",
    '"',
    ")",
    "...",
    "%%%",
)


def _random_word(rng: random.Random, *lengths: int) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeeotd", k=rng.choice(lengths))
    )


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in the template with a random value."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: _random_word(rng, *range(1, 12)),
        "S": lambda: _random_word(rng, 2, 3, 3),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "K": lambda: "".join(rng.choices(string.ascii_uppercase + string.digits, k=8)),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    target_length = rng.choice((TRAINING_CHARS,) * 5 + (rng.randrange(TRAINING_CHARS),))
    while len(text) < target_length:
        draw = rng.random()
        if draw < 0.17:
            (kind,) = rng.choices(
                list(PII_TEMPLATES),
                [len(templates) + 3 for templates in PII_TEMPLATES.values()],
            )
            token = fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            if len(text) + len(token) >= TRAINING_CHARS:
                continue
            text += rng.choice(("",) * 12 + ("<", "("))
            spans.append(Span(kind, len(text), len(text) + len(token)))
        elif draw < 0.37:
            token = fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
        else:
            token = _random_word(rng, *range(1, 8), rng.randrange(8, 28))
        text += token + rng.choice(_PUNCTUATION) + rng.choice(" " * 9 + "\n")
    return text[:TRAINING_CHARS], spans


def generate_labelled_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` examples that mix random words, PII and hard negatives."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]
