"""Personal data replaced by keyed surrogates of the same type.

Addresses and numbers are permuted within their own format by a keyed Feistel
network: digits stay digits, letters stay letters of the same case, and two
different values never get the same surrogate. Names get invented names that
match gender and script. Those are drawn by a keyed hash, so all names of the
corpus are checked for collisions first, and drawn longer until there are none.
The same value has the same surrogate everywhere. Names are found after a form of
address, which also tells the gender, with all their parts and initials; a document's
other mentions of a part found so are replaced as well.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.sources.tables import read_table

#: Demonstration key. Whoever knows the key can undo the permuted surrogates, so production runs pass their own.
KEY = b"vellum-demonstration-key"

#: Forms of address before a name, by gender.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа", "Κυρία"),
    "m": ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
    "": ("Dr", "Prof"),
}
_TITLE = r"(?<![\p{L}\p{N}])(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?\x20+(?=\p{L})"
#: How every title starts. Tested first, it rules out most places in a text for Spark's filter.
_TITLE_START = r"(?=\p{Lu}\p{Ll})"

#: Small words inside names, which stay as they are.
PARTICLES = "von van der den de la di da del du le ten ter zu al bin".split()
_PART = r"(?:\p{Lu}\.(?=\x20?\p{L})|\p{Lu}[\p{L}\p{M}'’-]*+)"
_PARTICLES = r"(?:(?:" + "|".join(PARTICLES) + r")\x20+)*+"
_NAME = rf"({_TITLE})({_PARTICLES}{_PART}(?:\x20*+{_PARTICLES}{_PART})*+)"
_LETTERS = r"[\p{L}\p{M}]++"

#: Country codes of one, two and three digits.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Patterns of the other kinds, tried from the left in this order. Card numbers also have to pass the Luhn test.
#: Phone numbers come in any grouping: 8 to 15 digits after a plus sign, 9 to 12 in groups after a 0, ten
#: in a row that don't start with 0 or 1, or three groups.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![\w.+-])[3-6]\d{3}(?:[\x20-]?\d{4}){2}[\x20-]?\d{3,4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+.])(?:\+(?=(?:[\x20()./-]{0,2}\d){8,15}(?![\x20.-]?\d))\d(?:[\x20()./-]{0,2}\d)+"
             r"|(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)|\d{2,4})[\x20.-]\d{3,4}[\x20.-]\d{3,4}"
             r"|(?=0(?:[\x20/-]?\d){8,11}(?![\x20/-]?\d))0\d{1,4}(?:[\x20/-]\d{2,8})+"
             r"|[2-9]\d{9})(?![\w-])",
}

#: What every number starts with, tested before the patterns: most places in a text are ruled out by one character.
_NUMBER_START = r"(?=[\dA-Z+(])(?=[\d+(]|[A-Z]{2}\d{2})"

#: Sounds that names are built from, by script; other scripts reuse letters near the original ones.
SOUNDS = {"LATIN": ("bdfghklmnprstvz", "aeiou"), "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"), "GREEK": ("βγδκλμνπρστφ", "αειου")}
FEMALE_END = {"LATIN": "a", "CYRILLIC": "а", "GREEK": "α"}
MALE_END = {"LATIN": "n", "CYRILLIC": "н", "GREEK": "ς"}


@lru_cache(1)
def _patterns() -> tuple[re.Pattern, regex.Pattern, regex.Pattern, re.Pattern]:
    kinds = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items() if kind != "email")
    numbers = re.compile(f"{_NUMBER_START}(?:{kinds})", re.A)
    return numbers, regex.compile(_NAME), regex.compile(_LETTERS), re.compile(KINDS["email"], re.A)


def _drawn(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=32).digest(), "big")


def permuted(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of the numbers below ``size``: Feistel rounds, repeated until the result is in range."""
    half = 1 << max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    while True:
        left, right = divmod(value, half)
        for turn in range(6):
            left, right = right, (left + _drawn(key, label, size, turn, right)) % half
        value = left * half + right
        if value < size:
            return value


def reformatted(value: str, key: bytes, kind: str) -> str:
    """Permute a value's digits and letters; its other characters stay, so a number keeps its surrogate in any notation."""
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in value]
    starts = ["0" if c.isdigit() else "A" if c.isupper() else "a" for c in value]
    number, size = 0, 1
    for c, base, start in zip(value, sizes, starts):
        if base > 1:
            number, size = number * base + ord(c) - ord(start), size * base
    form = "".join(start for base, start in zip(sizes, starts) if base > 1)
    number, found = permuted(number, size, key, f"{kind}:{form}"), []
    for c, base, start in zip(reversed(value), reversed(sizes), reversed(starts)):
        number, digit = divmod(number, base)
        found.append(chr(ord(start) + digit) if base > 1 else c)
    return "".join(reversed(found))


def _luhn(number: str) -> bool:
    digits = map(int, re.sub(r"\D", "", number)[::-1])
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def _iban_valid(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _until(found: Callable[[str], str], good: Callable[[str], bool], value: str) -> str:
    """Repeat a permutation until its result is of the wanted form; it stays one to one on values of that form."""
    value = found(value)
    while not good(value):
        value = found(value)
    return value


def surrogate(value: str, kind: str, key: bytes = KEY) -> str:
    """The replacement of an address or number. Cards pass the Luhn test, and IBANs theirs if the value does."""
    change = lambda v: reformatted(v, key, kind)
    if kind == "email":
        name, host = value.lower().rsplit("@", 1)
        host, top = host.rsplit(".", 1)
        return f"{change(name)}@{change(host)}.{top}"
    if kind == "ip":
        number = 0
        for part in value.split("."):
            number = number * 256 + int(part)
        number = permuted(number, 2**32, key, kind)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        return value[0] + _until(change, lambda v: _luhn(value[0] + v), value[1:])
    if kind == "iban":
        valid = _iban_valid(value)
        return value[:2] + _until(change, lambda v: _iban_valid(value[:2] + v) == valid, value[2:])
    if kind == "phone" and value[0] == "+":
        code = re.match(_COUNTRY, value)[0]
        return code + change(value[len(code):])
    return change(value)


def name_surrogate(name: str, gender: str, width: int, key: bytes = KEY) -> str:
    """An invented name in the same script. ``gender`` is ``f``, ``m`` or, for family names, empty.

    The gender only decides how the name ends.
    """
    script = unicodedata.name(name[0], "?").split()[0]
    drawn = _drawn(key, "name", name.lower())

    def pick(letters: str) -> str:
        nonlocal drawn
        drawn, at = divmod(drawn, len(letters))
        return letters[at]

    if script in SOUNDS:
        consonants, vowels = SOUNDS[script]
        end = {"f": FEMALE_END, "m": MALE_END}.get(gender, {}).get(script, "")
        made = "".join(pick(consonants) + pick(vowels) for _ in range(width))
        made = (made[:-1] + end if gender == "f" else made + end).capitalize()
        return made.upper() if name.isupper() else made
    return "".join(pick(_near(name[0], str.isalpha)) for _ in range(width + 1))


def _near(letter: str, kind: Callable[[str], bool]) -> str:
    """The letters of a kind around a letter, in the order of the script."""
    block = ord(letter) & ~0x3F
    return "".join(c for c in map(chr, range(block, block + 64)) if kind(c) and unicodedata.category(c) != "Lm")


def initial_surrogate(initial: str, key: bytes = KEY) -> str:
    """Another initial of the same script; different initials stay different."""
    letters = _near(initial, str.isupper)
    return letters[permuted(letters.index(initial), len(letters), key, f"initial:{letters[0]}")] if initial in letters else initial


def name_genders(text: str) -> dict[str, str]:
    """Each name part found after a form of address, in lower case, with its gender; family names have none.

    A given name after a title that tells no gender has that of the document's
    other titles before it, or else the one that its ending suggests.
    """
    _, names, letters, _ = _patterns()
    told, guessed = {}, {}
    for title, name in names.findall(text):
        gender = next(g for g, titles in TITLES.items() if title.rstrip(" .") in titles)
        *given, family = [part.lower() for part in letters.findall(name) if part[0].isupper() and len(part) > 1] or [""]
        for part in given:
            if gender:
                told.setdefault(part, gender)
            else:
                guessed.setdefault(part, "f" if part[-1] in FEMALE_END.values() else "m")
        guessed[family] = guessed.get(family, "")
    guessed.pop("", None)
    return guessed | told


def name_width(texts: DataFrame, key: bytes = KEY) -> int:
    """The fewest syllables with which no two names of the corpus share a surrogate, and none is a real name."""
    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([p for text in frame["text"] for p in name_genders(text).items()], columns=["part", "gender"])

    titled = texts.where(F.col("text").rlike(_TITLE_START + _TITLE))
    names = stored(titled.mapInPandas(parts, "part string, gender string").distinct(), "names")
    if names.isEmpty():
        return 2
    width = 2
    while True:
        @F.pandas_udf("string")
        def made(part: pd.Series, gender: pd.Series) -> pd.Series:
            return pd.Series([name_surrogate(p, g, width, key).lower() for p, g in zip(part, gender)], dtype=object)

        drawn = names.select("part", made("part", "gender").alias("made"))
        real = names.select(F.col("part").alias("made")).distinct()
        shared = drawn.groupBy("made").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
        if shared.isEmpty() and drawn.join(real, "made", "left_semi").isEmpty():
            return width
        width += 1


def replaced(text: str, width: int, key: bytes = KEY) -> tuple[str, int]:
    """The text with surrogates, and how many values were replaced."""
    numbers, names, letters, emails = _patterns()
    genders, count = name_genders(text), 0

    def other(match) -> str:
        nonlocal count
        kind = match.lastgroup or "email"
        if kind == "card" and not _luhn(match[0]):
            return match[0]
        count += 1
        return surrogate(match[0], kind, key)

    def part(match) -> str:
        word = match[0]
        if not word[0].isupper():
            return word
        return name_surrogate(word, genders.get(word.lower(), ""), width, key) if len(word) > 1 else initial_surrogate(word, key)

    def mention(match) -> str:
        nonlocal count
        if match[0].lower() not in genders or not match[0][0].isupper():
            return match[0]
        count += 1
        return part(match)

    def without_names(piece: str) -> str:
        nonlocal count
        found, at = [], 0
        for name in names.finditer(piece):
            count += 1
            found += [letters.sub(mention, piece[at:name.start()]), name[1], letters.sub(part, name[2])]
            at = name.end()
        return "".join([*found, letters.sub(mention, piece[at:])])

    # Surrogates of one kind hold nothing that a later pattern could take for another kind.
    pieces = emails.split(text) if "@" in text else [text]
    kept = [numbers.sub(other, without_names(piece) if genders else piece) for piece in pieces]
    found = [other(m) for m in emails.finditer(text)] if len(pieces) > 1 else []
    return "".join(x for pair in zip(kept, [*found, ""]) for x in pair), count


def with_surrogates(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """All columns of the documents with personal data in ``text`` replaced, and ``n_replaced``.

    Texts without any are unchanged, and null texts stay null. Equal rows stay equal. An
    own ``n_replaced`` of the documents is replaced; an empty table stays empty.
    """
    width = name_width(docs.select(F.col("text").cast("string")), key)

    @F.pandas_udf("struct<text:string,count:long>")
    def changed(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else replaced(text, width, key) for text in texts]
        return pd.DataFrame(rows, columns=["text", "count"])

    new = changed(F.col("text").cast("string"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    return (docs.select(F.struct(*others, F.lit(None).alias("n_replaced")).alias("row"), new.alias("new"))
            .select(*[F.col("new.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"],
                    F.col("new.count").alias("n_replaced")))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return with_surrogates(read_table(spark, root, "documents").select("doc_id", "text"))
