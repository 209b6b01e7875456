"""Synthetic labelled PII examples for training when no real data is available."""

import random
import string
from collections.abc import Iterator

from shiftline.llm.pii_features import COMMON_TLDS, CONTEXT_KEYWORDS
from shiftline.llm.pii_patterns import Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Templates for PII and for hard negatives. Placeholders: # digit, N digit from 2 to 9, O octet,
# H hex group, W word, E top-level domain, Y year, M month, D day.
_FORMATS = {
    "email": [
        "W.W@W.E",
        "W##@W.W.E",
        "Wé.Wü@W.E",
        "W@Wö.E",
        "W @ W.E",
        "W [at] W [dot] E",
        "W.W(at)W.E",
        "W[at]W[.]E",
        "W {at} W.E",
        "W at W dot E",
        "W dot W at W dot E",
    ],
    "ip": [
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2###:H:H:H:H:H:H:H",
        "2###:H::H:H",
    ],
    "card": [
        "4###############",
        "4###############",
        "52##############",
        "4### #### #### ####",
        "55##-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
        "6011 #### #### ####",
    ],
    "phone": [
        "+1 (N##) N##-####",
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N##########",
        "+N# (0)## ######",
        "+N# ###/#######",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/######",
        "00N# ### ######",
    ],
    "harmless": [
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "M:D:D",
        "Y-Y",
        "Y Y Y",
        "(Y) N##-N##",
        "N##-N###",
        "N ### ###",
        "N# ### ### ###",
        "N.###.###",
        "$N######.##",
        "N#.######",
        "-N#.##### N#.#####",
        "N######",
        "N########",
        "N#########",
        "1#########",
        "1############",
        "978-#-###-#####-#",
        "9###############",
        "1### #### #### ####",
        "W-N#######",
        "N.#.####.###",
        "N.#.#.#.#",
        "N.O.3##.9##",
        "N# N# N# N# N# N#",
        "N N# N## N N#",
        "N.# N.# N.# N.#",
        "H-N###-N###-H",
        "##:##:##:##:##:##",
        "add::face",
        "W at W.E",
        "W at W.W",
        "W @W.W",
        "W at W dot W",
    ],
}
# Templates that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ["N#########", "N## ### ###", "N##-####", "N## N## ####", "0N########"],
    "card": ["N### #### #### ####", "N###############"],
}


def generate_synthetic_examples(n_examples: int, seed: int = 0) -> Iterator[Example]:
    """Yield (text, PII spans) pairs. Each text contains one or two PII or non-PII values."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        text, spans = _random_filler(rng), []
        for kind in rng.choices(
            list(_FORMATS), [2, 2, 3, 5, 9], k=rng.choice([1, 1, 2])
        ):
            templates = _FORMATS[kind]
            if rng.random() < 0.35:
                text += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
                    [" ", ": ", " is ", " me on "]
                )
                templates = templates + 2 * _CONTEXT_DEPENDENT_FORMATS.get(kind, [])
            template = rng.choice(templates)
            value = _fill_template(template, rng)
            while template in _FORMATS["card"] and not passes_luhn(
                extract_digits(value)
            ):
                value = value[:-1] + rng.choice(string.digits)
            if kind != "harmless":
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        yield text + _random_filler(rng), spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: _random_word(rng),
        "E": lambda: rng.choice(COMMON_TLDS),
        "Y": lambda: rng.randrange(1900, 2040),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 31):02}",
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: random.Random) -> str:
    return "".join(f"{_random_word(rng)} " for _ in range(rng.randrange(5)))
