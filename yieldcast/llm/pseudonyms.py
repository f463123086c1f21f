"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value is recognised by its form and, where it has one, its check digit. The
valid values of a form are numbered from 0 to n - 1, and a keyed Feistel network
permutes these numbers. So a card number becomes another valid card number and a
date another date, no two values share a pseudonym, and the same value has the
same one in every document, which keeps documents linkable without a table of
values. Only the holder of the key can reverse it.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.session import ship_package

ROUNDS = 8
DIGITS, LETTERS, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

FORMS = re.compile(
    r"""(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?<![A-Za-z0-9])(?:
        (?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
        |(?P<secret>[0-9a-f]{32,128}|[0-9A-F]{32,128})
        |(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})
        |(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
        |(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.[0-9])
        |(?P<card>[0-9](?:[ -]?[0-9]){12,18})
        |(?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})
    )(?![A-Za-z0-9])
    |(?P<abroad>\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5})(?![A-Za-z0-9])""",
    re.VERBOSE,
)
#: What may stand in a run of groups that is no usual number as a whole. Cards need one of their
#: usual layouts here, as one in ten runs of digits has a right check digit by chance.
CHECKED = re.compile(
    r"""(?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    |(?P<card>[0-9]{13,19}
        |(?<![0-9]-)(?:[0-9]{4}(?:[ ][0-9]{4}){3}(?:[ ][0-9]{1,3})?|[0-9]{4}[ ][0-9]{6}[ ][0-9]{4,5})
        |[0-9]{4}(?:-[0-9]{4}){3}(?:-[0-9]{1,3})?|[0-9]{4}-[0-9]{6}-[0-9]{4,5})""",
    re.VERBOSE,
)
UNCHECKED = re.compile(
    r"""(?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})
    |(?P<abroad>\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5})""",
    re.VERBOSE,
)
GROUP = re.compile("[A-Za-z0-9]+")
#: Signs of the longest IBAN with its spaces.
LONGEST = 43
MAY_HOLD = re.compile(r"[0-9@]")


def permuted(x: int, n: int, key: bytes, form: str, back: bool = False) -> int:
    """A keyed permutation of 0 ... n - 1, different for each form; `back` reverses it."""
    half = max(1, (n - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    rounds = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    while True:
        left, right = x >> half, x & mask
        for r in rounds:
            from_half = left if back else right
            seed = f"{form}|{n}|{r}|{from_half}".encode()
            scrambled = int.from_bytes(hashlib.blake2b(seed, key=key).digest(), "big") & mask
            left, right = (right ^ scrambled, left) if back else (right, left ^ scrambled)
        x = left << half | right
        if x < n:  # else walk on along the cycle until it is back among the valid numbers
            return x


def luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def _signs(value: str, key: bytes, form: str, back: bool) -> str:
    """Permute a string over all strings with digits, small and capital letters in the same places."""
    sets = [s for c in value for s in [DIGITS if c in DIGITS else LETTERS if c in LETTERS else LETTERS.upper() if c in LETTERS.upper() else c]]
    x, n = 0, 1
    for c, s in zip(value, sets):
        x, n = x * len(s) + s.index(c), n * len(s)
    x = permuted(x, n, key, f"{form}{''.join(s[0] for s in sets)}", back)
    out = []
    for s in reversed(sets):
        x, at = divmod(x, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def _fill(value: str, signs: str) -> str:
    """Put new letters and digits in the places of the old ones."""
    new = iter(signs)
    return "".join(next(new) if c.isalnum() else c for c in value)


def _card(value: str, key: bytes, back: bool) -> str | None:
    digits = re.sub("[ -]", "", value)
    if luhn_sum(digits) % 10:
        return None
    body = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card', back):0{len(digits) - 1}d}"
    return _fill(value, body + str(-luhn_sum(body + "0") % 10))


def _iban_rest(bare: str) -> int:
    return int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97


def _iban(value: str, key: bytes, back: bool) -> str | None:
    bare = value.replace(" ", "")
    if _iban_rest(bare) != 1:
        return None
    account = _signs(bare[4:], key, f"iban{bare[:2]}", back)
    return _fill(value, f"{bare[:2]}{98 - _iban_rest(bare[:2] + '00' + account):02d}{account}")


def _kind_of_day(day: datetime.date) -> tuple[bool, int]:
    """What a date's notation shows of it: how many digits month and day need, and whether the day can be a month."""
    return day.month > 9, (day.day > 9) + (day.day > 12)


@functools.cache
def _days() -> dict[tuple[bool, int], list[int]]:
    """All days from 1900 to 2099 by kind."""
    kinds = defaultdict(list)
    for day in range(FIRST_DAY, LAST_DAY + 1):
        kinds[_kind_of_day(datetime.date.fromordinal(day))].append(day)
    return kinds


def _date(value: str, key: bytes, back: bool) -> str | None:
    """Dates of 1900 to 2099. With slashes the month comes first if it can.

    A date has the same pseudonym in every notation. Days are permuted among those that
    need as many digits, so 1/2/2020 stays as short as it is and reads the same way round.
    """
    parts = re.split("[-./]", value)
    order = "ymd" if "-" in value else "mdy" if "/" in value and int(parts[0]) <= 12 else "dmy"
    given = dict(zip(order, map(int, parts)))
    try:
        day = datetime.date(given["y"], given["m"], given["d"])
    except ValueError:
        return None
    kind = _kind_of_day(day)
    days = _days()[kind]
    if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return None
    x = permuted(bisect_left(days, day.toordinal()), len(days), key, f"date{kind}", back)
    new = datetime.date.fromordinal(days[x])
    numbers = {"y": new.year, "m": new.month, "d": new.day}
    return _fill(value, "".join(f"{numbers[c]:0{len(part)}d}" for c, part in zip(order, parts)))


def _ip(value: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    x = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", back)
    return ".".join(str(p) for p in x.to_bytes(4, "big"))


def _ssn(value: str, key: bytes, back: bool) -> str | None:
    """Areas 001 to 899 but for 666, groups from 01, serial numbers from 0001."""
    area, group, serial = (int(p) for p in value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    x = permuted(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "ssn", back)
    x, serial = divmod(x, 9999)
    area, group = divmod(x, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(value: str, key: bytes, back: bool) -> str | None:
    """The country code stays."""
    code = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]{2}|", value)[0]
    rest = value[len(code) :]
    digits = re.sub("[^0-9]", "", rest)
    if not 6 <= len(digits) <= 14:
        return None
    return code + _fill(rest, _signs(digits, key, "phone", back))


def _email(value: str, key: bytes, back: bool) -> str:
    """The part before the @ is permuted; the domain stays."""
    name, at, domain = value.partition("@")
    return _signs(name, key, "email", back) + at + domain


def _secret(value: str, key: bytes, back: bool) -> str | None:
    if value.isdigit():
        return None
    new = f"{permuted(int(value, 16), 16 ** len(value), key, 'secret', back):0{len(value)}x}"
    return new.upper() if value.upper() == value else new


FORM_OF = {"email": _email, "iban": _iban, "secret": _secret, "date": _date, "ssn": _ssn, "ip": _ip, "card": _card, "phone": _phone, "abroad": _phone}


def _within(pattern: re.Pattern, text: str, run: re.Match, key: bytes, back: bool) -> tuple[str, int, int, str] | None:
    """The first valid number that starts in a run of groups and ends with a group, the longest if there are more.

    Returns its form, start, end and pseudonym.
    """
    groups = [g.span() for g in GROUP.finditer(text, run.start(), run.end() + LONGEST) if g.end() == len(text) or not text[g.end()].isalnum()]
    starts = sorted({run.start(), *(a for a, _ in groups if a < run.end())})
    for start in starts:
        for end in (b for _, b in reversed(groups) if start < b <= start + LONGEST):
            m = pattern.fullmatch(text, start, end)
            value = m and FORM_OF[m.lastgroup](m[0], key, back)
            if value:
                return m.lastgroup, start, end, value
    return None


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """The text with every recognised value replaced, and the forms of what was replaced.

    `back` restores the text. Only where other digits or capitals stand right
    beside a number, they may by chance make another valid number with its
    pseudonym; such a number comes back when given alone.
    """
    if not MAY_HOLD.search(text):
        return text, []
    parts: list[str] = []
    forms: list[str] = []
    at = 0
    while m := FORMS.search(text, at):
        form, (start, end) = m.lastgroup, m.span()
        value = FORM_OF[form](m[0], key, back)
        if form in ("iban", "card", "abroad") and not (value and CHECKED.fullmatch(m[0])):
            inner = _within(CHECKED, text, m, key, back)
            if value is None and not inner:
                inner = _within(UNCHECKED, text, m, key, back)
            form, start, end, value = inner or (form, start, end, value)
        parts.append(text[at : m.start()])
        if start > m.start():
            before, found = pseudonymise(text[m.start() : start], key, back)
            parts.append(before)
            forms += found
        parts.append(text[start:end] if value is None else value)
        if value is not None:
            forms.append("phone" if form == "abroad" else form)
        at = end
    return "".join(parts) + text[at:], forms


def _texts(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, forms = [], []
            for text in batch["text"]:
                new, found = (None, []) if text.as_py() is None else pseudonymise(text.as_py(), key)
                texts.append(new)
                forms.append(found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(forms, pa.list_(pa.string()))], ["doc_id", "text", "forms"])

    return run


def pseudonymised(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format.

    Returns a row per row of `docs`: doc_id, text and forms, one entry for each
    replaced value in order (email, iban, secret, date, ssn, ip, card or phone).
    Numbers that fail their check digit or range stay. Null texts stay null.
    `key` has 1 to 64 bytes.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_texts(key), "doc_id long, text string, forms array<string>")
