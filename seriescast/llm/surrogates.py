"""Personal data and secrets replaced by surrogates of the same kind and format.

A value's surrogate comes from a keyed permutation of all values of its
format: digits give digits, vowels vowels, and separators stay. A surrogate
that has another format, in which it could meet another value's, is permuted
again. So a value has the same surrogate everywhere, different values have
different ones, and no table of values is kept. Check digits are made valid again, e-mail addresses
end in a reserved domain, and given names are exchanged within a list of their
gender and script.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by gender and script.
GIVEN_NAMES = {
    "female, Latin": "Alice Anna Barbara Carmen Claire Clara Elena Emily Emma Fatima Greta Hannah Helga Ingrid Isabel Jane Julia Laura Linda Lucia Maria Marie Mary Nadia Olivia Patricia Petra Sarah Sofia Sophie Susan Ursula".split(),
    "male, Latin": "Ahmed Antonio Carlos Charles Daniel David Diego Felix Frank George Hans Henry Jack Jacques James John Jorge Karl Klaus Lukas Luis Martin Michael Miguel Paul Peter Pierre Richard Robert Thomas Walter William".split(),
    "female, Cyrillic": "Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана София Татьяна".split(),
    "male, Cyrillic": "Александр Алексей Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split()

#: Characters that may stand for each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоу", "бвгджзклмнпрстфхцчшщ", "АЕИОУ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
HEX = ["0123456789abcdef"]
KEY_LETTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]

_GIVEN = {name: (kind, i) for kind, names in GIVEN_NAMES.items() for i, name in enumerate(names)}
_SURNAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|(\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?)([^\s\"']{6,})", re.I)
NUMBERS = re.compile(
    r"(?<![\w.+-])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})|(?P<iban>[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})|(?P<ssn>\d{3}-\d{2}-\d{4})|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}))(?![\w-]|\.\d)"
)
PERSON = re.compile(rf"\b(?:({'|'.join(_GIVEN)})((?: [^\W\d_]\.)? )|(?:{'|'.join(TITLES)})\.? )({_SURNAME})")


def permuted(value: str, key: bytes, alphabets: list[str] = ALPHABETS) -> str:
    """A keyed one-to-one replacement of ``value`` by a string of the same format; other characters stay.

    The characters' places in their alphabets are two numbers, of the first
    and of the second half, to which keyed hashes of each other are added in turn.
    """
    own = [(i, next((a for a in alphabets if c in a), "")) for i, c in enumerate(value)]
    own = [(i, a) for i, a in own if a]
    form = "".join(str(alphabets.index(a)) for _, a in own)
    halves = [own[: len(own) // 2], own[len(own) // 2 :]]
    sizes, numbers = [1, 1], [0, 0]
    for side, half in enumerate(halves):
        for i, alphabet in half:
            sizes[side] *= len(alphabet)
            numbers[side] = numbers[side] * len(alphabet) + alphabet.index(value[i])
    for turn in range(8):
        side = 1 - turn % 2
        told = hmac.new(key, f"{turn} {form} {numbers[1 - side]}".encode(), hashlib.sha512).digest()
        numbers[side] = (numbers[side] + int.from_bytes(told)) % sizes[side]
    out = list(value)
    for side, half in enumerate(halves):
        for i, alphabet in reversed(half):
            numbers[side], place = divmod(numbers[side], len(alphabet))
            out[i] = alphabet[place]
    return "".join(out)


def _permuted_within(value: str, key: bytes, alphabets: list[str], belongs: Callable[[str], bool]) -> str:
    """The first of the repeated permutations of ``value`` that ``belongs``, as the value does itself: still one to one."""
    found = permuted(value, key, alphabets)
    while not belongs(found):
        found = permuted(found, key, alphabets)
    return found


def _is_key_id(value: str) -> bool:
    return re.fullmatch("AKIA[0-9A-Z]{16}", value) is not None


def _is_hex(value: str) -> bool:
    return re.fullmatch("[0-9a-f]+", value) is not None


def _secret(value: str, key: bytes) -> str:
    """Access key ids and hexadecimal secrets stay such, and no other secret becomes one."""
    if _is_key_id(value):
        return "AKIA" + permuted(value[4:], key, KEY_LETTERS)
    if _is_hex(value):
        return permuted(value, key, HEX)
    return _permuted_within(value, key, ALPHABETS, lambda found: not _is_hex(found) and not _is_key_id(found))


def _email(value: str, key: bytes) -> str:
    """All spellings of an address, which differ in capitals, keep standing for one."""
    small = value.lower()
    if len(small) != len(value):  # few letters are longer when small
        small = value
    new = permuted(small, key)
    return "".join(c.upper() if old.isupper() else c for c, old in zip(new, value)) + ".example"


def _luhn(digits: str) -> int:
    """The sum that is a multiple of ten for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _card(value: str, key: bytes) -> str:
    """Issuer's first digit kept, the last one made to fit."""
    last = max(i for i, c in enumerate(value) if c.isdigit())
    body = value[0] + permuted(value[1:last], key)
    return body + str(-_luhn("".join(filter(str.isdigit, body)) + "0") % 10)


def _iban_check(value: str) -> int:
    """The remainder that is 1 for valid account numbers."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _iban(value: str, key: bytes) -> str:
    """Country kept. Check digits are made to fit where they did, and elsewhere do not come to fit."""
    letters = ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    if _iban_check(value) != 1:
        return value[:2] + _permuted_within(value[2:], key, letters, lambda found: _iban_check(value[:2] + found) != 1)
    body = permuted(value[4:], key, letters)
    return f"{value[:2]}{98 - _iban_check(value[:2] + '00' + body):02d}{body}"


def _address(value: str, key: bytes) -> str:
    """Four bytes, permuted as eight hexadecimal digits."""
    mixed = permuted("".join(f"{int(part):02x}" for part in value.split(".")), key, HEX)
    return ".".join(str(int(mixed[i : i + 2], 16)) for i in range(0, 8, 2))


def _phone(value: str, key: bytes) -> str:
    """Country code kept."""
    code = re.match(r"(?:\+\d{1,3})?", value)[0]
    return code + permuted(value[len(code) :], key)


def _given(name: str, key: bytes) -> str:
    """The name that lies a keyed number of places further in the list."""
    kind, i = _GIVEN[name]
    names = GIVEN_NAMES[kind]
    step = 1 + int.from_bytes(hmac.new(key, kind.encode(), hashlib.sha256).digest()) % (len(names) - 1)
    return names[(i + step) % len(names)]


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    return kind != "card" or _luhn("".join(filter(str.isdigit, value))) % 10 == 0


NUMBER_KINDS: dict[str, Callable[[str, bytes], str]] = {"ip": _address, "iban": _iban, "card": _card, "ssn": permuted, "phone": _phone}


def with_surrogates(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with its personal data replaced, and how often each kind was found."""
    found: Counter[str] = Counter()

    def secret(m: re.Match) -> str:
        found["secret"] += 1
        return m[1] + _secret(m[2], key) if m[2] else _secret(m[0], key)

    def email(m: re.Match) -> str:
        found["email"] += 1
        return _email(m[0], key)

    def number(m: re.Match) -> str:
        if not _valid(m.lastgroup, m[0]):
            return m[0]
        found[m.lastgroup] += 1
        return NUMBER_KINDS[m.lastgroup](m[0], key)

    if "AKIA" in text or "=" in text or ":" in text:
        text = SECRET.sub(secret, text)
    if "@" in text:
        text = EMAIL.sub(email, text)
    text = NUMBERS.sub(number, text)
    people = list(PERSON.finditer(text))
    if people:
        found["person"] = len(people)
        new = {m[3]: permuted(m[3], key) for m in people} | {m[1]: _given(m[1], key) for m in people if m[1]}
        # A name stands for the same person where it is alone, too.
        text = re.sub(rf"\b(?:{'|'.join(sorted(map(re.escape, new), key=len, reverse=True))})\b", lambda m: new[m[0]], text)
    return text, dict(found)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the column ``found``, the number of entities of each kind.

    Equal keys give equal surrogates. Null texts stay null; a column ``found`` is replaced.
    """

    @F.pandas_udf("struct<text string, found map<string, int>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, {}) if t is None else with_surrogates(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "found"])

    rows = docs.withColumn("_new", replaced("text"))
    return rows.withColumns({"text": F.col("_new.text"), "found": F.col("_new.found")}).drop("_new")
