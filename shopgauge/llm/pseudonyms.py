"""Replace personal data (PII) in text with keyed, format-preserving pseudonyms.

Each kind of PII has a detection pattern and a function that validates and replaces matches. The
function indexes all valid values in the match's format, and a Feistel permutation selects another.
"""

from __future__ import annotations

import functools
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.batches import map_texts, with_struct_fields
from shopgauge.llm.feistel import FeistelPermutation

# Maps (value, domain size, tweak) to another value in the domain.
PermutationStep = Callable[[int, int, str], int]

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

_START = r"(?<![0-9A-Za-z])"
_END = r"(?![0-9A-Za-z]|\.[0-9])"
_NUMBER = r"(?<![0-9]\.)"
_YEAR = r"(?:19|20)[0-9]{2}"
_DAY = "[0-9]{1,2}"
# English month names. Each is abbreviated to its first three letters.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_HEXADECIMAL = re.compile("[0-9a-fA-F]+")


def pseudonymise(
    docs: DataFrame, key: bytes, *, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace the PII in ``text`` and record each replacement in ``pii_spans`` (kind, start, end).

    ``kinds`` selects from :data:`FORMATS` and defaults to :data:`DEFAULT_KINDS`. A pseudonym keeps
    the original's field widths, separators and case, passes the same validation and always differs
    from it. It depends only on the value and ``key``, so equal values stay equal across documents
    and runs, regardless of separators, and distinct values stay distinct. Anyone with the key can
    :func:`restore` the originals.

    Spans are zero-based, end-exclusive code point offsets into the new text. Null or empty text is
    unchanged. Rows are processed independently, and an existing ``pii_spans`` column is replaced.
    """
    return _rewrite_pii(docs, key, kinds, direction=1)


def restore(
    docs: DataFrame, key: bytes, *, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same ``key`` and ``kinds``.

    An abbreviated month is restored in full if its pseudonym was May, which has only one form.
    """
    return _rewrite_pii(docs, key, kinds, direction=-1)


class PiiRewriter:
    """Scans text left to right and replaces each valid PII value using a keyed permutation."""

    def __init__(
        self, key: bytes, kinds: Sequence[str] | None = None, direction: int = 1
    ) -> None:
        if not key:
            raise ValueError("The key must not be empty.")
        if unknown := set(kinds or ()) - set(FORMATS):
            raise ValueError(f"Unknown kinds of personal data: {sorted(unknown)}.")
        self.key = key
        self.direction = direction
        self.formats = [
            (kind, re.compile(pattern), replace)
            for kind, (pattern, replace) in FORMATS.items()
            if kind in (kinds or DEFAULT_KINDS)
        ]
        combined_pattern = "|".join(pattern.pattern for _, pattern, _ in self.formats)
        self.candidate = re.compile(f"{_START}(?:{combined_pattern})")
        self.sign = re.compile("[0-9@]|A[KS]IA")

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and a (kind, start, end) span for each replacement."""
        if not self.sign.search(text):
            return text, []
        pieces, spans = [], []
        input_pos = output_pos = search_pos = 0
        while candidate := self.candidate.search(text, search_pos):
            search_pos = candidate.start() + 1
            for kind, pattern, replace in self.formats:
                match = pattern.match(text, candidate.start())
                if match and (
                    replacement := replace(match, functools.partial(self._step, kind))
                ):
                    start = match.start(match.lastgroup or 0)
                    pieces += [text[input_pos:start], replacement]
                    output_pos += start - input_pos + len(replacement)
                    spans.append((kind, output_pos - len(replacement), output_pos))
                    input_pos = search_pos = match.end()
                    break
        return "".join([*pieces, text[input_pos:]]), spans

    def _step(self, kind: str, value: int, size: int, tweak: str) -> int:
        return FeistelPermutation(self.key, f"{kind}:{tweak}", size).step(
            value, self.direction
        )


def _rewrite_pii(
    docs: DataFrame, key: bytes, kinds: Sequence[str] | None, direction: int
) -> DataFrame:
    rewriter = PiiRewriter(key, kinds, direction)

    def rewrite_batch(texts: list[bytes]) -> list[tuple]:
        results = (
            rewriter.rewrite(text.decode(errors="surrogateescape")) for text in texts
        )
        # Most texts are unchanged, so return None for those to avoid sending them back to the JVM.
        return [
            (text.encode(errors="surrogateescape") if spans else None, spans)
            for text, spans in results
        ]

    result = map_texts(
        "text",
        rewrite_batch,
        "text binary, spans array<struct<kind string, start int, end int>>",
    )
    text = F.coalesce(result["text"].cast("string"), F.col("text"))
    return with_struct_fields(
        docs, F.struct(text.alias("text"), result["spans"].alias("pii_spans"))
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: str) -> str:
    """Replace the digits in ``text`` with ``digits``, in order."""
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), text)


def _permute_digits(digits: str, step: PermutationStep, tweak: str) -> str:
    return f"{step(int(digits), 10 ** len(digits), tweak):0{len(digits)}}"


def _permute_choices(
    items: Sequence, choices: Sequence[Sequence], step: PermutationStep, tweak: str
) -> list:
    """Encode ``items`` as a mixed-radix number over ``choices``, permute it and decode it."""
    value = 0
    for item, options in zip(items, choices):
        value = value * len(options) + options.index(item)
    value = step(value, math.prod(map(len, choices)), tweak)
    result = []
    for options in reversed(choices):
        value, index = divmod(value, len(options))
        result.append(options[index])
    return result[::-1]


def _same_category_characters(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block.

    A non-alphanumeric character maps only to itself.
    """
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char for char in block_chars if unicodedata.category(char) == category
    )


def _permute_characters(text: str, step: PermutationStep, tweak: str) -> str:
    return "".join(
        _permute_choices(
            text, [_same_category_characters(char) for char in text], step, tweak
        )
    )


def _luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _permute_preserving_checksum(number: str, step: PermutationStep) -> str:
    """Permute a number, preserving its first digit (the card network) and its Luhn checksum."""
    digits = _extract_digits(number)
    checksum = _luhn_sum(digits)
    payload = digits[0] + _permute_digits(digits[1:-1], step, f"{digits[0]}{checksum}")
    return _replace_digits(
        number, f"{payload}{(checksum - _luhn_sum(payload + '0')) % 10}"
    )


def _is_card(number: str) -> bool:
    """Check whether ``number`` is a card number with a valid Luhn checksum.

    Unless it has 16 digits, it must also start with a bank card digit (2-6), to exclude timestamps.
    """
    digits = _extract_digits(number)
    return _luhn_sum(digits) == 0 and (len(digits) == 16 or digits[0] in "23456")


def _rewrite_card(match: re.Match, step: PermutationStep) -> str | None:
    return _permute_preserving_checksum(match[0], step) if _is_card(match[0]) else None


def _rewrite_account(match: re.Match, step: PermutationStep) -> str | None:
    """Rewrite 16 digits that fail card validation, as a mistyped card still identifies its owner."""
    return None if _is_card(match[0]) else _permute_preserving_checksum(match[0], step)


def _rewrite_iban(match: re.Match, step: PermutationStep) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
        return f"{98 - int(number) % 97:02}"

    compact = match[0].replace(" ", "")
    country, check_digits, account = compact[:2], compact[2:4], compact[4:]
    if len(account) < 11 or check_digits != compute_check_digits(account):
        return None
    account = _permute_characters(account, step, country)
    replacements = iter(country + compute_check_digits(account) + account)
    return re.sub("[^ ]", lambda _: next(replacements), match[0])


def _rewrite_ssn(match: re.Match, step: PermutationStep) -> str | None:
    # Valid area, group and serial number ranges for US Social Security numbers.
    valid_ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in options for part, options in zip(parts, valid_ranges)):
        return None
    return "{:03}-{:02}-{:04}".format(*_permute_choices(parts, valid_ranges, step, ""))


def _rewrite_date(match: re.Match, step: PermutationStep) -> str | None:
    """Rewrite a date, preserving its format.

    1/2/2000 is parsed month first and 1.2.2000 day first, unless only the other order is valid.
    """
    fields = re.findall(r"\w+", match[0])
    numbers = [
        int(field) if field.isdigit() else 1 + _SHORT_MONTHS.index(field[:3])
        for field in fields
    ]
    month_first = (
        fields[0].isalpha() or numbers[1] > 12 or "/" in match[0] and numbers[0] <= 12
    )
    layout = "ymd" if numbers[0] > 99 else "mdy" if month_first else "dmy"
    try:
        day = original = date(*(numbers[layout.index(part)] for part in "ymd"))
    except ValueError:
        return None
    while day == original or _date_format(day) != _date_format(original):
        offset = step(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "")
        day = date.fromordinal(FIRST_DAY + offset)

    def format_field(part: str, template: str) -> str:
        if template.isalpha():
            return (_MONTHS if template in _MONTHS else _SHORT_MONTHS)[day.month - 1]
        return str({"y": day.year, "m": day.month, "d": day.day}[part]).zfill(
            len(template)
        )

    replacements = map(format_field, layout, fields)
    return re.sub(r"\w+", lambda _: next(replacements), match[0])


def _date_format(day: date) -> tuple[bool, bool, bool]:
    """Return flags for a two-digit month, a two-digit day and a day too large to be a month."""
    return day.month > 9, day.day > 9, day.day > 12


def _rewrite_ip_address(match: re.Match, step: PermutationStep) -> str | None:
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    choices = [ranges_by_width[len(part)] for part in parts]
    if not all(octet in options for octet, options in zip(octets, choices)):
        return None
    widths = "".join(str(len(part)) for part in parts)
    return ".".join(map(str, _permute_choices(octets, choices, step, widths)))


def _rewrite_phone(match: re.Match, step: PermutationStep) -> str:
    """Rewrite a phone number, preserving +1 in North America and the first two digits elsewhere."""
    digits = _extract_digits(match[0])
    if match[1]:
        return _replace_digits(
            match[0], digits[:-10] + _permute_digits(digits[-10:], step, "1")
        )
    return _replace_digits(
        match[0], digits[:2] + _permute_digits(digits[2:], step, digits[:2])
    )


def _rewrite_email(match: re.Match, step: PermutationStep) -> str:
    """Rewrite the local part of an email address, preserving the domain."""
    return f"{_permute_characters(match[1], step, match[2].lower())}@{match[2]}"


def _rewrite_secret(match: re.Match, step: PermutationStep) -> str | None:
    """Rewrite a secret, preserving whether it is hexadecimal. Labelled values must have a digit."""
    value = match[match.lastgroup]
    if match["labelled"] and not _extract_digits(value):
        return None
    if _HEXADECIMAL.fullmatch(value):
        choices = [
            _same_category_characters(char)[: 10 if char.isdigit() else 6]
            for char in value
        ]
        return "".join(_permute_choices(value, choices, step, "hexadecimal"))
    value = _permute_characters(value, step, "")
    while _HEXADECIMAL.fullmatch(value):
        value = _permute_characters(value, step, "")
    return value


# Pattern and rewrite function for each kind of PII, in the order they are tried at each position.
# The whole match is replaced, unless it ends in a named group, in which case only that group is.
FORMATS: dict[str, tuple[str, Callable[[re.Match, PermutationStep], str | None]]] = {
    "email": (
        r"([^\W_][\w.%+-]{0,63})@((?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63})",
        _rewrite_email,
    ),
    "secret": (
        r"A[KS]IA(?P<access_key>[0-9A-Z]{16})(?![0-9A-Za-z])"
        r"|(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?P<labelled>[0-9A-Za-z_+/.-]{8,4096})",
        _rewrite_secret,
    ),
    "iban": (
        rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?{_END}",
        _rewrite_iban,
    ),
    "card": (
        rf"{_NUMBER}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_END}",
        _rewrite_card,
    ),
    "account": (
        rf"{_NUMBER}(?:[0-9]{{16}}|[0-9]{{4}}(?:-[0-9]{{4}}){{3}}){_END}",
        _rewrite_account,
    ),
    "social_security": (
        rf"{_NUMBER}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}",
        _rewrite_ssn,
    ),
    "date": (
        rf"{_NUMBER}(?:{_YEAR}[-/]{_DAY}[-/]{_DAY}|{_DAY}[-/.]{_DAY}[-/.]{_YEAR}"
        rf"|(?:{_DAY} {_MONTH}|{_MONTH} {_DAY},?) {_YEAR})(?:{_END}|(?=T[0-9]))",
        _rewrite_date,
    ),
    "ip_address": (
        rf"{_NUMBER}[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}{_END}",
        _rewrite_ip_address,
    ),
    "phone": (
        rf"{_NUMBER}(?:(\+1[0-9]{{10}}"
        rf"|(?:\+1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-]|(?<=\+1 )[0-9]{{3}} )"
        rf"[0-9]{{3}}[ .-][0-9]{{4}})"
        rf"|\+[2-9](?:[ ()-]{{0,2}}[0-9]){{7,14}}(?![/-][0-9])){_END}",
        _rewrite_phone,
    ),
}
# "account" is opt-in: 16 digits that fail the checksum are just as likely to be an order number.
DEFAULT_KINDS = [kind for kind in FORMATS if kind != "account"]
