"""Synthetic pages with labeled lines, used to train the default line model.

The model uses only structural features of a line, not its vocabulary, so synthetic words work as
well as real ones and avoid language bias.
"""

import random
from itertools import accumulate

_SYLLABLES = (
    "a an be ca de el en er i in ka la le lo ma ne o on ra re sa st ta th ti un é ñ ü"
).split()
_SEPARATORS = (" | ", " | ", " > ", " * ", " / ", " :: ", " >> ")
_SYMBOLS = "#*$%&|<>=_~"


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        sizes = (1 + (rank > 15) * self.random.randint(1, 3) for rank in range(3000))
        self.vocabulary = [
            "".join(self.random.choices(_SYLLABLES, k=size)) for size in sizes
        ]
        self.zipf = list(
            accumulate(1 / rank for rank in range(2, len(self.vocabulary) + 2))
        )

    def words(self, min_words: int, max_words: int) -> list[str]:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return self.random.choices(self.vocabulary, cum_weights=self.zipf, k=count)

    def number(self) -> str:
        return str(self.random.randrange(10 ** self.random.choice((1, 2, 4, 4, 7, 12))))

    def sentence(self) -> str:
        templates = '{w} {w}, {t} {n} ({w}) "{w}" {u} {w}{n} {n}% {w}@{w}.org'.split()
        weights = (100, 10, 6, 3, 1, 1, 1, 1, 0.3, 0.3)
        text = " ".join(
            self.random.choices(templates, weights)[0].format(
                w=word, t=word.title(), u=word.upper(), n=self.number()
            )
            for word in self.words(1, 30)
        )
        return (
            text[0].upper() + text[1:] + self.random.choices(".?!:", (30, 2, 1, 1))[0]
        )

    def paragraph(self) -> str:
        return " ".join(
            self.sentence() for _ in range(self.random.choice((1, 1, 2, 3, 5)))
        )

    def wrapped_prose(self) -> str:
        return " ".join(self.words(3, 40))

    def unspaced_prose(self) -> str:
        ideographs = self.random.choices(
            range(0x4E00, 0x5E00), k=self.random.randint(8, 120)
        )
        return "".join(map(chr, ideographs)) + "。"

    def list_item(self) -> str:
        return (
            self.random.choice(("- ", "1. ", "* ")) + " ".join(self.words(6, 20)) + "."
        )

    def menu(self) -> str:
        separator = self.random.choice(_SEPARATORS)
        case_fn = self.random.choice((str, str.title))
        entries = [
            case_fn(word) for word in self.paragraph().split() + self.words(1, 2)
        ]
        return separator.join(entries) + self.random.choice(("", separator))

    def shouting(self) -> str:
        exclamations = "!" * self.random.randint(1, 3)
        separator = self.random.choice((" ", exclamations + " "))
        return separator.join(self.paragraph().upper().split()) + exclamations

    def decoration(self) -> str:
        width = self.random.randint(1, 4)
        words = self.paragraph().split()
        return " ".join(word + self.random.choice(_SYMBOLS) * width for word in words)

    def stuffing(self) -> str:
        keywords = self.random.choice((self.words(1, 4), self.sentence().split()[-1:]))
        return " ".join(keywords * self.random.randint(4, 30))

    def markup(self) -> str:
        templates = (
            '<a href="/{0}">{0}</a>',
            "var {0} = {{}};",
            ".{0}{{top:0}}",
            "</{0}>",
            "[{0}]",
        )
        return " ".join(
            self.random.choice(templates).format(word) for word in self.words(1, 8)
        )

    def figures(self) -> str:
        return " ".join(self.number() for _ in range(self.random.randint(5, 20)))

    def page(self) -> tuple[str, list[bool]]:
        content_generators = [self.paragraph] * 6 + [
            self.wrapped_prose,
            self.unspaced_prose,
            self.list_item,
        ]
        noise_generators = [self.menu, self.shouting, self.decoration, self.stuffing]
        noise_generators += [self.markup, self.figures]
        content_prob = self.random.choice((0.1, 0.6, 0.95))
        lines, labels = [], []
        for _ in range(self.random.randint(1, 4)):
            is_content = self.random.random() < content_prob
            generate_line = self.random.choice(
                content_generators if is_content else noise_generators
            )
            block = [generate_line() for _ in range(self.random.randint(1, 5))]
            if self.random.random() < (0.05 if is_content else 0.3):
                block += block[:2]
            lines += block
            labels += [is_content] * len(block)
        return "\n".join(lines), labels


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """Generate (text, labels) pairs with one label per line, which is True for content."""
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(count)]
