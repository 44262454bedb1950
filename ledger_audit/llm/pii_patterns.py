"""Regex patterns, validation and data augmentation for PII detection."""

import random
import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehind and possessive quantifiers do not change the matches; they keep matching time
# linear on long runs of digits.
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\b[A-Za-z]+\b")

# Common obfuscations of "@" and "." used to hide addresses from scrapers.
_OBFUSCATED_AT_SIGNS = (" [at] ", "[at]", " (at) ", "(at)", " @ ")
_OBFUSCATED_DOTS = (" [dot] ", "[dot]", " (dot) ", "(dot)", "[.]")


def find_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by kind and start."""
    spans = (
        [("email", *span) for span in _find_email_spans(text)] if "@" in text else []
    )
    first_digit = _DIGIT.search(text)
    if first_digit:
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [
                (kind, *match.span())
                for match in matches
                if is_valid_pii(kind, match[0])
            ]
    return spans


def is_valid_pii(kind: str, value: str) -> bool:
    """Check whether a value is plausible for its kind, in any format. Unknown kinds always pass."""
    parts = _DIGITS.findall(value)
    digits = "".join(parts)
    match kind:
        case "email":
            lowercased = value.lower()
            has_at = any(
                symbol in lowercased for symbol in ("@", *_OBFUSCATED_AT_SIGNS)
            )
            return has_at and any(
                symbol in lowercased for symbol in (".", *_OBFUSCATED_DOTS)
            )
        case "ip":
            return len(parts) == 4 and all(
                int(part.lstrip("0")[:4] or 0) <= 255 for part in parts
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15 and len(digits) < len(value)
    return True


def augment_value(kind: str, value: str, context: str, rng: random.Random) -> str:
    """Randomize a value's digits and words, often applying a format that the patterns miss.

    Replacement words come from `context`, so only its format distinguishes the value.
    """
    context_words = _WORD.findall(context) or ["name"]
    value = _WORD.sub(
        lambda word: rng.choice([word[0], *rng.choices(context_words, k=4)]), value
    )
    value = _DIGIT.sub(lambda _: rng.choice(string.digits), value)
    digits = "".join(_DIGITS.findall(value))
    if rng.random() < 0.25:
        return value
    match kind:
        case "email":
            obfuscated = value.replace(".", rng.choice((".", ".", *_OBFUSCATED_DOTS)))
            return obfuscated.replace("@", rng.choice(_OBFUSCATED_AT_SIGNS))
        case "ip":
            return value.replace(".", rng.choice(_OBFUSCATED_DOTS))
        case "card":
            return rng.choice((" ", "-", ".", "/", " - ")).join(
                re.findall(".{1,4}", digits)
            )
        case "phone":
            template = rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}) {} {}"))
            return template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
    return value


def randomize_words(text: str, probability: float, rng: random.Random) -> str:
    """Replace each word with random letters, with the given probability."""

    def replace_word(word: re.Match) -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
        return random_word if rng.random() < probability else word[0]

    return _WORD.sub(replace_word, text)


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each @ to avoid quadratic time on long words."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        at_index = domain.start()
        min_start = max(last_end, text.rfind("@", 0, at_index) + 1)
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_CHARACTERS))
        if start < at_index:
            last_end = domain.end()
            yield start, last_end


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
