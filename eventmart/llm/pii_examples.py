"""Synthetic lines labelled with PII spans, used to train the default span model.

All values are randomly generated from templates. In a template, `#` is a digit, `H` a hex digit,
`A` an uppercase letter, `*` any letter or digit, `W` a word, `O` an octet, `Y` a year, `M` a month
and `D` a day. A trailing `L` is the Luhn check digit, and a backslash escapes the next character.
"""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

from eventmart.llm.pii_patterns import Span, extract_digits, passes_luhn

_FILLER = (
    "the of and to in we saw it was on for with then after der und die mit les des pour que los con"
    " river window garden yesterday quickly paper morning report people answer"
).split()

_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+## ### #######",
    "0### #######",
)
_PHONES += ("+# (###) ###-####", "0# ## ## ## ##", "0##/#######")
_CARDS = (
    "4##############L",
    "5### #### #### ###L",
    "4###-####-####-###L",
    "4###.####.####.###L",
)
_LONG_NUMBERS = (
    "################",
    "#### #### #### ####",
    "###############",
    "#############",
)
_SHORT_NUMBERS = ("########", "#########", "##########", "###########", "############")
_DATES = ("Y-M-D", "D.M.Y", "M/D/Y")
_DIGESTS = ("H" * 32, "H" * 40, "H" * 64)
_KEYS = (
    r"\AKI\A" + "A#AA" * 4,
    "ghp_#" + "*" * 35,
    "sk-#" + "*" * 31,
    "xoxb-######-" + "*" * 24,
)
_AMOUNTS = ("# ### ###", "##.###.###", "#######.##", "#.######")
_IBANS = ("AA## #### #### #### #### ##", "AA##AAAA##############")
_TOKENS = (*_DIGESTS, "#" + "*" * 30)
_NAMES = ("WWW", "W_W_W", "//W.org/W", "W(W)")
_NO_CONTEXT = ("",)

# Each scenario is (PII kind or None for negative examples, context prefixes, value templates).
_SCENARIOS = (
    (
        "email",
        ("", "write to ", "mail: "),
        ("W [at] W [dot] com", "W.W(at)W.org", "W @ W.net"),
    ),
    (
        "email",
        ("", "contact "),
        ("W at W dot com", "W## at W dot de", "Wé@W.fr", "W.##@W.W.com"),
    ),
    (None, ("", "look "), ("W at W dot W", "W @ ##.##")),
    (
        "ip",
        ("", "client ", "logged in from "),
        ("O.O.O.O", "O[.]O[.]O[.]O", "2001:HHH::HHHH:HH"),
    ),
    ("ip", ("", "host "), ("2HHH:HHHH:HHHH:HH:HHHH:HHH:HHHH:HHHH",)),
    (
        None,
        ("", "at ", "version "),
        ("##:##:##", "#:##:##", "#.##.#", "#.#.9##.O", "7##.O.O.3##"),
    ),
    ("card", ("", "", "card ", "paid with ", "in 2019 ", "no. 7 "), _CARDS),
    (
        "card",
        ("card number ", "Visa: ", "Kreditkarte ", "carte ", "tarjeta "),
        _LONG_NUMBERS,
    ),
    (None, ("", "", "order ", "tracking no. ", "serial: ", "17.4 "), _LONG_NUMBERS),
    ("phone", ("", "", "call ", "Tel. ", "fax: "), _PHONES),
    (
        "phone",
        ("phone: ", "call me on ", "mobile ", "teléfono ", "Handy "),
        _SHORT_NUMBERS,
    ),
    (
        "phone",
        ("phone ", "call ", "tél. "),
        ("###-####", "### ### ###", "### ### ####"),
    ),
    (
        None,
        ("order ", "invoice no. ", "part ", "ticket #", "SKU: "),
        _PHONES[1:3] + _SHORT_NUMBERS,
    ),
    (None, ("", "total ", "population ", "$"), _AMOUNTS),
    (
        None,
        ("", "ISBN ", "pages "),
        ("978-#-###-#####-#", "Y-Y", "## ## ## # ## #", "Y (##) ###"),
    ),
    (
        None,
        _NO_CONTEXT,
        (*_SHORT_NUMBERS, "#######", "A#######", "AA######", "# # # # # # # # #"),
    ),
    ("account", ("account no. ", "Konto ", "compte ", "cuenta: "), _SHORT_NUMBERS),
    ("account", ("", "IBAN ", "wire to "), _IBANS),
    ("national_id", ("", "SSN ", "ssn: "), ("###-##-####",)),
    (
        "national_id",
        ("passport ", "tax id ", "SSN ", "Ausweis "),
        ("#########", "A########"),
    ),
    (
        "birth_date",
        ("born ", "date of birth: ", "DOB ", "geboren am ", "born on "),
        _DATES,
    ),
    (None, ("", "", "published ", "updated: ", "due "), (*_DATES, "Y-M-D ##:##")),
    ("device", ("", "mac ", "device "), ("HH:HH:HH:HH:HH:HH", "HH-HH-HH-HH-HH-HH")),
    ("secret", ('token = "', "api_key: ", "Bearer ", "secret='", "key="), _TOKENS),
    ("secret", ("", "export X=", 'key = "'), _KEYS),
    (
        "secret",
        ("password: ", "pwd=", 'Passwort = "', "passwd: "),
        ("WW####", "*" * 10, "AW#W#!"),
    ),
    (None, ("", "commit ", "sha256: ", 'checksum = "', "md5 "), _DIGESTS),
    (
        None,
        ("", "uuid: ", "id="),
        ("HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH", "W/Y/M/W-W-W-W-W"),
    ),
    (None, ("note: ", 'name = "', "color=", "see: ", "https:"), _NAMES),
)


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": digits,
        "H": "0123456789abcdef",
        "A": ascii_uppercase,
        "*": ascii_letters + digits,
        "W": _FILLER,
        "O": range(256),
        "Y": range(1930, 2030),
        "M": ("01", "03", "07", "11"),
        "D": ("02", "09", "17", "28"),
    }
    value = re.sub(
        r"\\(.)|[#HA*WOYMD]", lambda m: m[1] or str(rng.choice(choices[m[0]])), template
    )
    if template.endswith("L"):
        return next(
            value[:-1] + d for d in digits if passes_luhn(extract_digits(value) + d)
        )
    return value


def generate_example_lines(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate `count` synthetic lines, each paired with its PII spans."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        kind, contexts, templates = rng.choice(_SCENARIOS)
        context = rng.choice(contexts)
        value = _fill_template(rng.choice(templates), rng)
        suffix = (
            context[-1] if context.endswith(("'", '"')) else rng.choice(("", "", ","))
        )
        prefix = _fill_template("W " * rng.randint(0, 4), rng) + context
        line = prefix + value + suffix + _fill_template(" W" * rng.randint(0, 3), rng)
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append((line.upper() if rng.random() < 0.05 else line, spans))
    return examples
