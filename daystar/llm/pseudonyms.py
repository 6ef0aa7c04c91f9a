"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value found in a text is replaced by another value of the same format: a card
number by a card number with a valid check digit, a date by a real date written
the same way.  The replacement is a keyed Feistel permutation of the format's
values, so one value has one pseudonym in every document, different values have
different ones, and the holder of the key can reverse it.

| Kind | Accepted when | Permuted within |
| --- | --- | --- |
| card | 13 to 19 digits, in a row or in groups, Luhn check holds | numbers of that length whose check holds |
| iban | length of its country, check digits hold | accounts of that country with the same pattern of letters and digits |
| social | US social security number that can be given out, ``123-45-6789`` | such numbers |
| phone | ``+`` and 8 to 15 digits, or ten US digits in groups | numbers with the same country code |
| address | four numbers up to 255 | such addresses |
| date | a real day of 1900 to 2099: ``2024-05-31``, ``31.05.2024``, ``5/31/2024``, ``31 May 2024``, ``May 31st, 2024`` | real days with as many digits in day and month |
| mail | ``name@host`` | letters and digits of the name, each within its script |
| secret | ``AKIA`` keys, long quoted hexadecimal tokens | letters and digits after the prefix |
| network | global and local IPv6 addresses | addresses written with the same digits and the same first group |

A day has one pseudonym however it is written, unless a style cannot tell that
one apart (``Dec`` never becomes ``May``, which is short and long at once).
Mail names, accounts and tokens have one in upper and lower case.  Other digits
stay as they are.  Null texts stay null; repeated rows get the same pseudonyms.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts

ROUNDS = 8

# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(names.split())})\d\d(?:[ -]?[A-Za-z0-9]){{{length - 4}}}"
                 for length, names in IBAN_COUNTRIES.items())

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")
_MONTH = "(?i:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS) + "|Sept)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"

# Country codes of phone numbers; all others have three digits.
_COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# What may stand between two digits of a phone number; a date after it is not part of it.
_GAP = r"(?:[ ](?!\d{1,4}[-./]\d\d?[-./]\d)\(?|-|\((?=0\)|\d\d)|\)[ -]?)?"

# A letter or digit of a script that puts spaces between words, and of one that does not.
_SPACED = r"[^\W\u0e00-\u1dff\u2000-\U0010ffff]"
_UNSPACED = r"[^\W\x00-\u0dff\u1e00-\u1fff]"
_MARKS = r"[.+\-\u0300-\u036f]"  # also accents that are characters of their own
_HOST = rf"(?:(?:{_SPACED}|-)++\.)+(?:(?![\d_]){_SPACED}){{2,}}(?!{_SPACED})"

FINDER = re.compile(rf"""
    (?P<mail>(?u:(?<!{_SPACED})(?<!{_MARKS})(?:{_SPACED}++|{_MARKS}++)++@{_HOST}
      |(?<!\w)(?<!{_MARKS})(?:\w++|{_MARKS}++)++(?<={_UNSPACED})@{_HOST}))
  | (?P<secret>(?<![A-Za-z0-9])AKIA[A-Z0-9]{{16}}(?![A-Za-z0-9])
      |(?<=["'])(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}})(?=["']))
  | (?P<network>(?<![\w:.])(?:[23][0-9A-Fa-f]{{3}}|(?i:fe80|f[cd][0-9a-f]{{2}})):[0-9A-Fa-f:]{{2,34}}(?![\w:]))
  | (?P<iban>(?<![A-Za-z0-9])(?=[A-Za-z][A-Za-z]\d\d)(?i:{_IBAN})(?![A-Za-z0-9]))
  | (?P<social>(?<![\w.+-])\d{{3}}-\d\d-\d{{4}}(?![\w-]))
  | (?P<phone>\+\d{{1,3}}[ ]?\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}(?!\d)
      |(?<![\w+])\+(?:1(?:{_GAP}\d){{10}}|[2-9](?:{_GAP}\d){{5,12}}{_GAP}\d\d
        |1\.\d{{3}}\.\d{{3}}\.\d{{4}}|(?=\d+\.\d+\.)[2-9](?:\.?\d){{7,14}})(?!\d)
      |(?<![\w+])\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}(?!\d)
      |(?<![\w.+-])(?:1[ .-])?\d{{3}}(?P<dash>[ .-])\d{{3}}(?P=dash)\d{{4}}(?![\w-]|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{{4}}(?P<bar>[-/])\d\d?(?P=bar)\d\d?|\d{{4}}\.\d\d\.\d\d|\d\d?(?P<stroke>[-./])\d\d?(?P=stroke)\d{{4}})
      (?!\d|[-/.]\d)
      |(?<![\w./-])(?:{_DAY}[ -](?:of[ ])?{_MONTH}\.?,?[ -]|(?=[A-Za-z]{{3,9}}\.?[ ]\d){_MONTH}\.?[ ]{_DAY},?[ ])\d{{4}}(?!\d))
  | (?P<address>(?<![\w.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\w|\.\d))
  | (?P<card>(?<![\w.-])(?:\d{{13,19}}|\d{{4}}(?P<gap>[ -])\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{1,7}}
      |\d{{4}}(?P<space>[ -])\d{{6}}(?P=space)\d{{5}})(?![\w-]))
""", re.VERBOSE | re.ASCII)

# Mail holds an @ and a secret starts in one of two ways; every other kind has
# digits.  Texts with none of these are passed on unread.
_HINT = re.compile(r"""[@0-9]|AKIA|["'](?:[0-9a-f]{32}|[0-9A-F]{32})""")


class Permutation:
    """A keyed permutation of 0 .. size-1 for any size, and its inverse."""

    def __init__(self, key: bytes, size: int, tweak: str):
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._size = size
        self._rounds = [hashlib.blake2b(tweak.encode(), key=key, person=bytes([r]), digest_size=32).digest()
                        for r in range(ROUNDS)]

    def _mix(self, number: int, half: int) -> int:
        seed = half.to_bytes((self._half + 7) // 8, "little")
        digest = hashlib.blake2b(seed, key=self._rounds[number], digest_size=64).digest()
        return int.from_bytes(digest, "little") & (1 << self._half) - 1

    def _once(self, value: int, back: bool) -> int:
        left, right = value >> self._half, value & (1 << self._half) - 1
        for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ self._mix(number, left), left
            else:
                left, right = right, left ^ self._mix(number, right)
        return left << self._half | right

    def __call__(self, value: int, valid: Callable[[int], bool] = lambda _: True, back: bool = False) -> int:
        """Walk along the cycle to the next value that is in range and ``valid``;
        on valid values this is a permutation of the valid values."""
        while True:
            value = self._once(value, back)
            if value < self._size and valid(value):
                return value


def luhn_valid(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _refill(text: str, supply: str, places: str = "[0-9]") -> str:
    """``text`` with its digits, or all ``places``, replaced in order."""
    characters = iter(supply)
    return re.sub(places, lambda _: next(characters), text)


def _iban_check(country: str, account: str) -> str:
    """The two check digits of an account."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


def social_valid(number: int) -> bool:
    area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _ordinal(day: int) -> str:
    return "th" if 10 < day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


_DATE_PART = re.compile(r"([0-9]+)(st|nd|rd|th)?|[A-Za-z]{3,}")


def _date_order(parts: list[str], text: str) -> str:
    if len(parts[0]) == 4 and parts[0].isdigit():
        return "ymd"
    if parts[0].isalpha():
        return "mdy"
    # Numbers alone have the month first, unless there are dots or it is over 12.
    return "dmy" if parts[1].isalpha() or "." in text or int(parts[0]) > 12 else "mdy"


def read_date(text: str) -> tuple[date, tuple] | None:
    """The day that ``text`` names and the style it is written in, if it is a real one."""
    found = list(_DATE_PART.finditer(text))
    parts = [m[1] or m[0] for m in found]
    order = _date_order(parts, text)
    year, month, day = (parts[order.index(c)] for c in "ymd")
    style = [order, len(day)]
    if month.isalpha():
        name = "Sep" if month.title() == "Sept" else month.title()
        number = next((n for n, m in enumerate(MONTHS, 1) if name in (m, m[:3])), 0)
        style += [month.title() in MONTHS or len(month), month.isupper(), month.islower()]
    else:
        number = int(month)
        style.append(len(month))
    if month.isalpha() or len(day) + len(month) < 4:  # written without leading zeros, or mixed
        style += [day[0] == "0", month[0] == "0"]
    suffix = found[order.index("d")][2]
    style.append(suffix and suffix == _ordinal(int(day)))
    try:
        return date(int(year), number, int(day)), tuple(style)
    except ValueError:
        return None


def write_date(day: date, like: str) -> str:
    """``day`` written as the date ``like`` is."""
    order = iter(_date_order([m[1] or m[0] for m in _DATE_PART.finditer(like)], like))

    def put(match: re.Match) -> str:
        old, number = match[1] or match[0], {"y": day.year, "m": day.month, "d": day.day}[next(order)]
        if old.isalpha():
            name = MONTHS[number - 1] if old.title() in MONTHS else MONTHS[number - 1][:len(old)]
            return name.upper() if old.isupper() else name.lower() if old.islower() else name
        suffix = match[2] or ""
        return f"{number:0{len(old)}}" + (_ordinal(number) if suffix == _ordinal(int(old)) else suffix)

    return _DATE_PART.sub(put, like)


@cache
def _alphabet(block: int, category: str) -> str:
    """Letters or digits of one kind among 256 neighbouring characters beyond ASCII."""
    return "".join(c for c in map(chr, range(max(128, block << 8), block + 1 << 8)) if unicodedata.category(c) == category)


def _alphabet_of(character: str) -> str:
    """The characters that may stand for ``character``: itself alone if it is neither letter nor digit."""
    for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if character in alphabet:
            return alphabet
    category = unicodedata.category(character)
    return _alphabet(ord(character) >> 8, category) if character > "\x7f" and category[0] in "LN" else character


def _kind_of_day(day: date) -> tuple[bool, bool, bool]:
    """What a date's style may show of it: digits of day and month, and whether the day could be a month."""
    return day.day > 9, day.day > 12, day.month > 9


def _in_lower_case(change: Callable[[str], str], text: str) -> str:
    """``change`` applied to ``text`` in lower case; A-Z come back in their places."""
    changed = change("".join(c.lower() if c.isascii() else c for c in text))
    return "".join(new.upper() if old.isascii() and old.isupper() else new for old, new in zip(text, changed))


class Pseudonymiser:
    """Replaces values by pseudonyms under one key (1 to 64 bytes)."""

    def __init__(self, key: bytes, back: bool = False):
        self._key, self._back = key, back
        self._permutations: dict[tuple[int, str], Permutation] = {}

    def _permute(self, value: int, size: int, tweak: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        found = self._permutations.get((size, tweak))
        if found is None:
            if len(self._permutations) > 10_000:  # one for each length and letter pattern seen
                self._permutations.clear()
            found = self._permutations[size, tweak] = Permutation(self._key, size, tweak)
        return found(value, valid, self._back)

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        if not luhn_valid(digits):
            return text
        width = len(digits)
        return _refill(text, f"{self._permute(int(digits), 10**width, 'card', lambda v: luhn_valid(f'{v:0{width}}')):0{width}}")

    def iban(self, text: str) -> str:
        if text.islower():
            return self.iban(text.upper()).lower()
        plain = re.sub("[ -]", "", text)
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not plain.isupper():  # no account mixes cases
            return text
        if check != _iban_check(country, account):
            return text
        account = self._characters(account, f"iban {country}")
        return _refill(text, country + _iban_check(country, account) + account, "[A-Z0-9]")

    def social(self, text: str) -> str:
        value = int(text.replace("-", ""))
        return _refill(text, f"{self._permute(value, 10**9, 'social', social_valid):09}") if social_valid(value) else text

    def phone(self, text: str) -> str:
        head, trunk, tail = text.partition("(0)")  # dialled within the country only
        digits = re.sub(r"\D", "", head + tail)
        own = len(_COUNTRY_CODE.match(digits)[0]) if text[0] == "+" else len(digits) - 10
        width = len(digits) - own
        changed = _refill(head + tail, digits[:own] + f"{self._permute(int(digits[own:]), 10**width, 'phone'):0{width}}")
        return changed[:len(head)] + trunk + changed[len(head):]

    def address(self, text: str) -> str:
        try:
            value = int(ipaddress.IPv4Address(text))
        except ValueError:
            return text
        return str(ipaddress.IPv4Address(self._permute(value, 2**32, "address")))

    def date(self, text: str) -> str:
        start, end = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()
        found = read_date(text)
        if found is None or not start <= found[0].toordinal() < end:
            return text

        def fits(value: int) -> bool:
            day = date.fromordinal(start + value)
            return _kind_of_day(day) == _kind_of_day(found[0]) and read_date(write_date(day, text)) == (day, found[1])

        value = self._permute(found[0].toordinal() - start, end - start, "date", fits)
        return write_date(date.fromordinal(start + value), text)

    def _characters(self, text: str, kind: str) -> str:
        """Permute letters and digits among all texts with the same pattern of them."""
        digits = "0123456789abcdef"
        alphabets = [digits if kind == "hexadecimal" and c in digits else _alphabet_of(c) for c in text]
        value, size = 0, 1
        for character, alphabet in zip(text, alphabets):
            value = value * len(alphabet) + alphabet.index(character)
            size *= len(alphabet)
        value, out = self._permute(value, size, kind + " " + "".join(a[0] for a in alphabets)), []
        for alphabet in reversed(alphabets):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        return "".join(reversed(out))

    def mail(self, text: str) -> str:
        name, host = text.rsplit("@", 1)
        own = name.lstrip("._+-")  # what stands before may belong to the sentence
        return f"{name[:len(name) - len(own)]}{_in_lower_case(lambda t: self._characters(t, 'mail'), own)}@{host}"

    def secret(self, text: str) -> str:
        if text.startswith("AKIA"):
            return "AKIA" + self._characters(text[4:], "key")
        changed = self._characters(text.lower(), "hexadecimal")
        return changed if text == text.lower() else changed.upper()

    def network(self, text: str) -> str:
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return text
        first, rest = text.split(":", 1)
        return f"{first}:{_in_lower_case(lambda t: self._characters(t, 'hexadecimal'), rest)}"

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not _HINT.search(text):
            return text, 0
        changed = 0

        def put(match: re.Match) -> str:
            nonlocal changed
            found = match.group()
            pseudonym = getattr(self, match.lastgroup)(found)
            changed += pseudonym != found
            return pseudonym

        return FINDER.sub(put, text), changed


def pseudonymise(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in every whole text, and ``n_replaced``.

    All columns are kept in order, ``text`` changed; a column that is called
    ``n_replaced`` already is replaced.  One pass, no shuffle.  ``reverse``
    turns pseudonyms back, given the same key.
    """

    def make():
        names = Pseudonymiser(key, reverse)

        def work(part: pa.RecordBatch) -> dict:
            done = [(None, 0) if t is None else names.replace(t) for t in part.column("text").to_pylist()]
            return {"rest": part.column("rest"), "text": [t for t, _ in done], "n_replaced": [n for _, n in done]}

        return work

    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    rest = docs.select(F.struct(F.lit(0).alias("__"), *others).alias("rest"), "text")
    out = map_texts(rest, make, f"rest {rest.schema['rest'].dataType.simpleString()}, text string, n_replaced bigint")
    return out.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns
                        if c != "n_replaced"), "n_replaced")
