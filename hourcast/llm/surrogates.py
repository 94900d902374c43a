"""Replace personal data in texts by consistent, plausible surrogates."""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourcast.llm import symbols
from hourcast.llm.work import map_batches, whole_row

ENTITY = re.compile(r"""
    (?P<email>(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:sk|pk|ghp|xox[bp])[-_][A-Za-z0-9_-]{16,})(?![A-Za-z0-9]))
  | (?P<labelled>(?<=token\ =\ ")[^"\s]{8,}|(?<=token=)[^"\s]{8,}|(?<=api_key\ =\ ")[^"\s]{8,}|(?<=api_key=)[^"\s]{8,}|(?<=password\ =\ ")[^"\s]{6,}|(?<=password:\ )\S{6,})
  | (?P<account>\b[A-Z]{2}\d{2}(?:\ ?[0-9A-Z]{4}){3,7}(?:\ ?[0-9A-Z]{1,3})?\b)
  | (?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<card>(?<![\d-])[2-6](?:[ -]?\d){12,18}(?![\d-]))
  | (?P<address6>(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:]))
  | (?P<identity>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w.])(?!(?:1[89]|20)\d\d[ .-](?:1[89]|20)\d\d\b)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)
    # With + or 0 in front, in any grouping; a date is none.
    | (?<![\w.+])\+(?:\d{7,15}|\(?\d(?:[ ./()-]{0,3}\d){6,14})(?!\w)
    | (?<![\w.,:/+-])(?!\d\d[./-]\d\d[./-](?:19|20)\d\d)(?:0\d{8,13}|\(?0\d(?:[ ./()-]{0,3}\d){7,12})(?!\w)
    # Spanish numbers and Russian ones with the trunk digit 8.
    | (?<![\w.,:/+-])(?:[6-9]\d\d(?:[ .-]\d\d){3}|9\d[ .-]\d{3}(?:[ .-]\d\d){2}|8[ -]?\(?\d{3}\)?[ -]?\d{3}(?:[ -]?\d\d){2})(?!\w))
""", re.VERBOSE)
HINT = re.compile(r"[0-9@]|::|token|api_key|password")

# Country calling codes have one to three digits.
PREFIX = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0*")

TITLES = ("Mr Mister Mrs Ms Miss Herr Herrn Frau Monsieur Madame Mademoiselle Señor Señora Señorita "
          "Господин Госпожа Dr Prof").split()
# Common given names, by which people are found without a form of address.
MEN = set("""
    James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Mark Donald Steven
    Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen
    Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Henry Peter Adam
    Jean Pierre Michel André Philippe René Louis Alain Jacques Bernard Marcel Daniel Roger Claude Gérard Christian François Nicolas
    Vincent Laurent Julien Olivier Guillaume Antoine Étienne Mathieu Hugo Lucas Théo
    Hans Klaus Wolfgang Jürgen Dieter Manfred Uwe Günter Werner Horst Bernd Heinz Andreas Stefan Markus Matthias Jens Ralf Jörg Karl
    Ludwig Friedrich Heinrich Johannes Lukas Jonas Felix Maximilian Sebastian Tobias Florian
    Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Пётр Петр Павел Юрий Олег Игорь Виктор Борис Антон Максим
""".split())
WOMEN = set("""
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna
    Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Helen Sharon Cynthia Kathleen Amy Angela Anna Emma Nicole Samantha
    Katherine Christine Rachel Alice Jane Julie Olivia Sophia Charlotte
    Marie Jeanne Françoise Monique Catherine Nathalie Isabelle Jacqueline Sylvie Martine Nicole Camille Chloé Léa Élodie Céline Hélène
    Ursula Monika Petra Renate Sabine Helga Karin Brigitte Ingrid Erika Andrea Claudia Susanne Gisela Birgit Heike Katharina Johanna Lena
    Елена Ольга Наталья Татьяна Анна Мария Ирина Светлана Екатерина Людмила Галина Юлия Анастасия Дарья
""".split())
# People with these names mostly have two family names.
SPANISH_MEN = set("""Antonio José Manuel Francisco Juan Javier Jesús Carlos Alejandro Miguel Rafael Pedro Ángel Pablo Fernando Sergio
    Luis Jorge Alberto Diego Raúl Enrique Andrés Ramón Álvaro""".split())
SPANISH_WOMEN = set("""María Carmen Josefa Isabel Dolores Pilar Teresa Ana Francisca Lucía Mercedes Rosario Cristina Marta Elena
    Concepción Luisa Rosa Beatriz Sofía""".split())
GIVEN = MEN | WOMEN | SPANISH_MEN | SPANISH_WOMEN
CAPITAL = r"[^\W\d_a-zа-яёß-öø-ÿ]"
WORD = rf"{CAPITAL}[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)*"
PARTICLES = "de del la las los le du des von van der den zu ter".split()
NAME = re.compile(rf"\b(?:{'|'.join(TITLES)})\.? ({WORD}(?: {WORD}){{0,2}})\b")
TITLED = re.compile("|".join(TITLES))
CAPITALS = re.compile(rf"\b{WORD}(?: (?:{CAPITAL}\.|{'|'.join(PARTICLES)}|{WORD})(?!\w))+")
ARTICLES = "der|die|das|dem|den|des|ein|eine|einen|einem|einer|kein|keine|keinen"
# Consonants and vowels that surrogate names are composed of, and the letters that can stand for others.
LATIN = ("bcdfghjklmnprstvwxyz", "aeiou", "abcdefghijklmnopqrstuvwxyz", "nr")
CYRILLIC = ("бвгджзклмнпрстфхцчшщ", "аеиоу", "абвгдежзийклмнопрстуфхцчшщъыьэюяё", "нр")


def keyed_number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=16).digest(), "big")


def permuted(value: int, size: int, key: bytes, tweak: str) -> int:
    """Another number below ``size``; different numbers always get different results.

    Keyed Feistel rounds permute the smallest square of a power of two that holds ``size``;
    results outside the range are permuted again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            left, right = right, left ^ (keyed_number(key, tweak, size, turn, right) & mask)
        value = left << half | right
        if value < size:
            return value


def reshaped(text: str, key: bytes, tweak: str, keep: int = 0) -> str:
    """Replace letters and digits by others of their kind; hex stays hex, all else stays in place.

    Texts of one shape are permuted among themselves, so two of them never get the same surrogate.
    The first ``keep`` letters or digits stay.
    """
    digits = "0123456789"
    is_hex = re.fullmatch(r"[0-9a-f]{32,}|[0-9A-F]{32,}", text)
    case = "abcdef" if text.lower() == text else "ABCDEF"
    sets, value, size = [], 0, 1
    for c in text:
        own = digits + case if is_hex else next(
            (s for s in (digits, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c)
        own = c if keep > 0 and len(own) > 1 else own
        keep -= len(own) > 1 or (own == c and c.isalnum())
        sets.append(own)
        value, size = value * len(own) + own.index(c), size * len(own)
    value, out = permuted(value, size, key, tweak + "|".join(map(str, map(len, sets)))), []
    for own in reversed(sets):
        value, at = divmod(value, len(own))
        out.append(own[at])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers end with."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def card_surrogate(text: str, key: bytes) -> str:
    """Another card number in the same format; its check digit is right exactly if the original's is."""
    digits = re.sub(r"\D", "", text)
    wrong = (int(digits[-1]) - int(luhn_digit(digits[:-1]))) % 10
    new = reshaped(digits[:-1], key, f"card{wrong}")
    new = iter(new + str((int(luhn_digit(new)) + wrong) % 10))
    return re.sub(r"\d", lambda _: next(new), text)


def email_surrogate(text: str, key: bytes) -> str:
    local, _, domain = text.rpartition("@")
    return f"{reshaped(local, key, domain)}@{keyed_number(key, 'domain', domain.lower()) % 36**8:x}.example.com"


def address_surrogate(text: str, key: bytes) -> str:
    value = permuted(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def address6_surrogate(text: str, key: bytes) -> str:
    """Another IPv6 address of the same kind; all notations of one address get the same."""
    try:
        high, low = divmod(int(ipaddress.IPv6Address(text)), 1 << 112)
    except ValueError:
        return reshaped(text, key, "address6")
    return str(ipaddress.IPv6Address(high << 112 | permuted(low, 1 << 112, key, f"address6 {high}")))


def phone_surrogate(text: str, key: bytes) -> str:
    """Another number with the same country code or zeros in front, whatever the grouping."""
    digits = re.sub(r"[^\d+]", "", text)
    new = iter(reshaped(digits, key, "phone", keep=len(PREFIX.match(digits)[0].lstrip("+"))).lstrip("+"))
    return re.sub(r"\d", lambda _: next(new), text)


@lru_cache(1 << 16)
def name_surrogate(name: str, key: bytes) -> str:
    """An invented name for one word of a name, the same everywhere; different words never get the same.

    Names of one length are permuted among themselves, and the result is written in syllables. The last
    letter tells common men's names, common women's names and all others apart.
    """
    if "-" in name:
        return "-".join(name_surrogate(part, key) for part in name.split("-"))
    word = name.lower()
    consonants, vowels, letters, ends = CYRILLIC if re.search("[а-яё]", word) else LATIN
    base, digits = len(letters) + 1, []
    for c in word:
        # Other letters take an escape digit and their code point.
        code = ord(c)
        digits += [letters.index(c)] if c in letters else [base - 1, *(code // base**i % base for i in range(5))]
    value = 0
    for digit in digits:
        value = value * base + digit
    value = permuted(value, base ** len(digits), key, "name") + sum(base**i for i in range(len(digits)))
    out = ""
    while value:
        value, at = divmod(value, len(consonants) * len(vowels))
        out = consonants[at // len(vowels)] + vowels[at % len(vowels)] + out
    kind = word.capitalize()
    out += ends[0] if kind in MEN | SPANISH_MEN else "" if kind in WOMEN | SPANISH_WOMEN else ends[1]
    return out.upper() if name.isupper() else out.capitalize()


MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": email_surrogate, "address": address_surrogate, "address6": address6_surrogate, "card": card_surrogate,
    "secret": partial(reshaped, tweak="secret"), "labelled": partial(reshaped, tweak="secret"),
    "account": partial(reshaped, tweak="account", keep=2), "identity": partial(reshaped, tweak="identity"),
    "phone": phone_surrogate,
}


def people(text: str) -> set[str]:
    """The words of people's names: after a form of address, or a common given name with what follows it."""
    found = {part for name in NAME.findall(text) for part in name.split(" ")} if TITLED.search(text) else set()
    for run in CAPITALS.findall(text):
        words = run.split(" ")
        start = next((i for i, word in enumerate(words) if word.split("-")[0] in GIVEN), len(words))
        given, family = [], []
        for word in words[start:]:
            if not family and word.split("-")[0] in GIVEN:
                given.append(word)
            elif word not in PARTICLES and not word.endswith("."):
                family.append(word)
        family = family[:2 if given and given[0] in SPANISH_MEN | SPANISH_WOMEN else 1]
        # A word that the text also uses with an article or in lower case is no name.
        family = [w for w in family if not re.search(rf"(?<!van )(?<!von )\b(?:(?:{ARTICLES}) {w}|{w.lower()})\b", text)]
        if family or len(given) > 1:
            found.update(given + family)
    return found


def replace_names(text: str, key: bytes) -> tuple[str, int]:
    """Replace people's names where they are found and wherever they recur; script and capitals stay."""
    names = people(text)
    if not names:
        return text, 0
    names |= {name.upper() for name in names}
    return re.subn(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b",
                   lambda m: name_surrogate(m[0], key), text)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many mentions were replaced."""
    make = lru_cache(None)(lambda kind, found: MAKERS[kind](found, key))
    count = 0
    if HINT.search(text):
        text, count = ENTITY.subn(lambda m: make(m.lastgroup, m[0]), text)
    text, names = replace_names(text, key)
    return text, count + names


def _replace(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text", 1 << 22):
            done = [(None, 0) if text is None else replace_entities(text, key) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("row"), pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                ["row", "text", "n_replaced"])


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in every whole text: ``row`` (all columns), ``text`` and ``n_replaced``.

    Covers email addresses, IP addresses, phone, card, account and identity numbers, access tokens
    and people named with a form of address or a common given name. Surrogates depend only on ``key``
    and the original, so one entity has one surrogate throughout the corpus. Structured values are
    permuted within their format and names among names of their length, which rules out
    collisions. Null texts stay null; other columns are untouched.
    """
    rows = docs.select(whole_row(docs), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_replaced", T.LongType())])
    return map_batches(rows, partial(_replace, key=key), schema)
