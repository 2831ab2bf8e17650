"""Replace personal data in texts by keyed surrogates of the same type and form.

A person's name is found after a title; its words are then replaced wherever the same text has them.

A value becomes a number: its place among all values of its form, where a digit may
become any digit, a vowel any vowel of its script and a consonant any
consonant. A keyed permutation of these numbers, with no fixed point,
gives the surrogate. As a permutation never sends two numbers to one, different
values keep different surrogates and equal values equal ones, in all
documents and without a shared table. ``verified`` checks this on the stored result.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import stored

# Titles that announce a person's name.
TITLES = (
    "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин",
    "Dr", "Prof", "Κύριος", "Κυρία",
)
# Given names by script and gender. A known name is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice", "Anna", "Carmen", "Claire", "Elena", "Emma", "Hannah", "Ingrid", "Julia", "Laura", "Lucia", "Maria",
        "Mary", "Nina", "Paula", "Sarah", "Sophie", "Susan",
    ),
    ("latin", "male"): (
        "Adam", "Carlos", "Daniel", "David", "Felix", "Hans", "Henry", "James", "Jean", "John", "Juan", "Lukas",
        "Martin", "Michael", "Paul", "Peter", "Robert", "Thomas",
    ),
    ("cyrillic", "female"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"),
    ("cyrillic", "male"): ("Алексей", "Борис", "Иван", "Михаил", "Николай", "Павел", "Пётр", "Сергей"),
}
_KNOWN_NAMES = {
    name.lower(): (group, place) for group, names in GIVEN_NAMES.items() for place, name in enumerate(names)
}
# Small words inside family names. Alone they are no mention of a person.
PARTICLES = frozenset("al bin da de del della den der des di do dos du el la las le los van von y zu".split())
# Words that may follow a name with a capital letter and are none.
_NO_NAMES = (
    "The|This|That|He|She|It|We|You|They|His|Her|And|But|In|On|At|If|When|Der|Die|Das|Er|Sie|Es|Und|Il|Elle|Les|Et|Ella|Y|"
    "Он|Она|Это|Но"
)
# Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "áéíóúàèùâêîôûäöü",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", "ćčďłńňřśšťźż",
)
_PLACE = {char: (alphabet, alphabet.index(char)) for alphabet in ALPHABETS for char in alphabet}
_HEX = "0123456789abcdef"

# The French M. is a title only with its dot.
_TITLE = "|".join([*TITLES, r"M(?=\.)"])
_CAPITALS = "|".join(title.upper() for title in TITLES)
_UPPER = r"[^\W\d_a-zà-öø-ÿа-яё]"
_INITIALS = rf"{_UPPER}\.(?:[ -]?{_UPPER}\.)*"
_WORD = rf"(?!(?:{_NO_NAMES}|{_TITLE})\b)(?:{_UPPER}['’])?{_UPPER}[^\W\d_]+(?:['’-]{_UPPER}[^\W\d_]+)*"
_PART = rf"(?:(?:{'|'.join(sorted(PARTICLES))}) |[dl]['’]){{0,3}}(?:{_WORD}|{_INITIALS}|{_UPPER}(?= {_UPPER}[^\W\d_]))"
_GAP = "[ \u00a0\u202f./-]"
_PHONES = (
    # International, in one piece or in groups.
    rf"(?<![\w+])\+(?:{_GAP}?\(?\d\)?){{8,15}}(?!\w)",
    # North American.
    r"(?<![\w+])(?:\(\d{2,4}\)[ .-]?|\d{3}[.-]|[2-9]\d\d[ \u00a0])\d{3}[ \u00a0.-]\d{4}(?!\w)",
    # National with a leading 0, as in French, German and British numbers. One kind of gap tells them from dates with a time.
    r"(?<![\w+.,/-])\(0\d{1,4}\) ?\d(?:[ \u00a0./-]?\d){5,9}(?!\w)",
    rf"(?<![\w+.,/-])0\d\d?(?P<gap>{_GAP})\d(?:(?P=gap)?\d){{6,9}}(?!\w)",
    rf"(?<![\w+.,/-])0\d{{3,4}}(?P<wide>{_GAP})\d(?:(?P=wide)?\d){{5,9}}(?!\w)",
    # Spanish.
    r"(?<![\w+.,/-])(?:[6-9]\d\d(?:(?:[ \u00a0.-]\d\d){3}|(?:[ \u00a0-]\d{3}){2})|[89]\d[ \u00a0.-]\d{3}(?:[ \u00a0.-]\d\d){2})"
    r"(?![\w-]|[ \u00a0.,]\d)",
)
# The first kind that fits at a place is taken: a card or national id can begin like a phone number.
_GROUP = "[0-9A-Fa-f]{1,4}"
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    # Access keys with a known beginning.
    "access_key": r"(?<![0-9A-Za-z])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36,})(?![0-9A-Za-z])",
    # Global, local and link-local addresses.
    "ip6": rf"(?<![\w:.])(?:[23][0-9A-Fa-f]{{3}}|[Ff][C-Ec-e][0-9A-Fa-f]{{2}})"
           rf"(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![\w:])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{4}[ -]){3}\d{4}(?![\w-])|(?<![\w.])\d{13,19}(?!\w)",
    "phone": "|".join(_PHONES),
    # In capitals, where every word looks like a name, two words are taken.
    "name": rf"(?<!\w)(?:(?:(?:{_TITLE})\.? )+{_PART}(?:(?: |(?<=\.)){_PART})*|(?:{_CAPITALS})\.? {_UPPER}+(?: {_UPPER}{{2,}})?(?!\w))",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items() if kind != "email"))
_EMAIL = re.compile(KINDS["email"])
_TITLED = re.compile(rf"(?:(?:{_TITLE}|{_CAPITALS})\.? )+")
_LETTERS = re.compile(r"[^\W\d_]+")
_SHORT_NAME = re.compile(rf"({_UPPER})\. ?([^\W\d_]+)")
# A word that may be a name's, with the initials before it.
_MENTION = re.compile(rf"(?<!\w)(?:{_INITIALS} ?)?(?:{_UPPER}['’])?({_UPPER}[^\W\d_]+)")


@functools.cache
def _alphabet(char: str) -> str:
    """The characters that may stand for a lower-case one: its alphabet, or digits or letters near it in its script."""
    if char in _PLACE:
        return _PLACE[char][0]
    if char.isdecimal():
        return "".join(chr(ord(char) - unicodedata.decimal(char) + i) for i in range(10))
    if not char.isalpha():
        return ""
    near = map(chr, range(ord(char) // 32 * 32, ord(char) // 32 * 32 + 32))
    alike = [c for c in near if c.isalpha() and c not in _PLACE and len(c.upper()) == 1 and c.upper().lower() == c]
    return "".join(alike) if char in alike else ""


def _permuted(number: int, size: int, key: bytes, form: bytes) -> int:
    """Send 0..size-1 to itself by a keyed permutation without fixed points (size 2 or more).

    The permutation P is a Feistel network, walked until it stays below
    ``size``. The result is P(P⁻¹(number) + 1), which never equals ``number``.
    """
    half = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half) - 1

    def scramble(value: int, turns) -> int:
        left, right = value >> half, value & mask
        for turn in turns:
            block = right.to_bytes(-(-half // 8), "little")
            digest = hashlib.blake2b(bytes([turn]) + form + b"\0" + block, key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        return right << half | left

    def walk(value: int, turns) -> int:
        value = scramble(value, turns)
        while value >= size:
            value = scramble(value, turns)
        return value

    return walk((walk(number, range(7, -1, -1)) + 1) % size, range(8))


def _spell(value: str, key: bytes, kind: str) -> str:
    """Replace each letter and digit by one of its alphabet; case and other characters stay."""
    lower = [char.lower() for char in value]
    hexadecimal = kind in ("secret", "ip6")
    alphabets = [_HEX if hexadecimal and char in _HEX else _alphabet(char) for char in lower]
    number, size = 0, 1
    for char, alphabet in zip(lower, alphabets):
        if alphabet:
            number = number * len(alphabet) + alphabet.index(char)
            size *= len(alphabet)
    if size < 2:
        return value
    form = "".join(alphabet[0] if alphabet else char for char, alphabet in zip(lower, alphabets))
    number = _permuted(number, size, key, f"{kind} {form}".encode())
    out = []
    for char, alphabet in zip(reversed(value), reversed(alphabets)):
        if alphabet:
            number, digit = divmod(number, len(alphabet))
            upper = any(map(str.isupper, value)) if hexadecimal else char.isupper()
            out.append(alphabet[digit].upper() if upper else alphabet[digit])
        else:
            out.append(char)
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _other_name(name: str, key: bytes) -> str:
    """Another name of the same list for a known given name; for any other, a new spelling that is no known name."""
    if name.lower() in _KNOWN_NAMES:
        group, place = _KNOWN_NAMES[name.lower()]
        names = GIVEN_NAMES[group]
        new = names[_permuted(place, len(names), key, group[1].encode())]
        return new.upper() if name.isupper() else new
    new = _spell(name, key, "name")
    while new.lower() in _KNOWN_NAMES:
        new = _spell(new, key, "name")
    return new


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one detected value: same kind, same form, different for different values (ignoring case)."""
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        return ".".join(map(str, _permuted(number, 1 << 32, key, b"ip").to_bytes(4, "big")))
    if kind == "card":
        # The last digit keeps its distance from the check digit, so valid numbers stay valid.
        body, last = _spell(value[:-1], key, kind), int(value[-1])
        digits = ["".join(filter(str.isdigit, text)) for text in (value[:-1], body)]
        return body + _alphabet(value[-1])[(last - _check_digit(digits[0]) + _check_digit(digits[1])) % 10]
    if kind == "email":
        # The top-level domain and the reserved example domains stay.
        kept = re.search(r"(?:(?<=[@.])example)?\.[^.]+$", value, re.IGNORECASE).start()
        new = _spell(value[:kept], key, kind)
        while re.search(r"[@.]example$", new, re.IGNORECASE):
            new = _spell(new, key, kind)
        return new + value[kept:]
    if kind == "name":
        title = _TITLED.match(value)
        kept = title.end() if title else 0
        return value[:kept] + _LETTERS.sub(lambda part: _other_name(part.group(), key), value[kept:])
    if kind in ("access_key", "ip6", "iban"):
        # The known beginning stays: of a key, an address block or a country.
        kept = {"access_key": 4, "ip6": value.find(":"), "iban": 2}[kind]
        return value[:kept] + _spell(value[kept:], key, kind)
    if kind == "phone":
        # The country code stays, or the first digit of a national number, which tells its kind.
        kept = re.match(r"(?:\+\d{1,3}(?=\D)|\(?\d)?", value).end()
        return value[:kept] + _spell(value[kept:], key, kind)
    return _spell(value, key, kind)


def _later_mentions(text: str, names: list[str]) -> list[re.Match]:
    """Where the words of the titled ``names`` stand in the text, with or without their title."""
    words = set()
    for name in names:
        *first, last = _LETTERS.findall(name[_TITLED.match(name).end() :].lower())
        words |= {last, *first} - (PARTICLES - {last})
    return [m for m in _MENTION.finditer(text) if m.group(1).lower() in words]


def _initials(names: list[str], key: bytes) -> dict[tuple[str, str], str]:
    """The new initial for each initial and last name that abbreviate one of the titled ``names``."""
    found = {}
    for name in names:
        *first, last = _LETTERS.findall(name[_TITLED.match(name).end() :])
        found |= {(f[0].lower(), last.lower()): _other_name(f, key)[0].upper() for f in first if len(f) > 1}
    return found


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with every detected value replaced, and the replacements (kind, place and length in the new text)."""
    if not text:
        return text, []
    found = [("email", m) for m in _EMAIL.finditer(text)] if "@" in text else []
    found += [(m.lastgroup, m) for m in _ANY.finditer(text)]
    if not found:
        return text, []
    names = [m.group() for kind, m in found if kind == "name"]
    if names:
        found += [("name", m) for m in _later_mentions(text, names)]
    initials = _initials(names, key)
    parts, entities, at, length = [], [], 0, 0
    for kind, match in sorted(found, key=lambda f: (f[1].start(), -f[1].end())):
        if match.start() < at:
            continue
        new = surrogate(kind, match.group(), key)
        short = _SHORT_NAME.fullmatch(match.group()) if kind == "name" and initials else None
        if short and (short.group(1).lower(), short.group(2).lower()) in initials:
            # The same person's new initial. Several names may share it, so it is a kind of its own.
            kind, new = "short_name", initials[short.group(1).lower(), short.group(2).lower()] + new[1:]
        parts += [text[at : match.start()], new]
        length += match.start() - at
        entities.append({"kind": kind, "start": length, "length": len(new), "original": match.group()})
        length += len(new)
        at = match.end()
    return "".join([*parts, text[at:]]), entities


def _digest(kind: str, value: str, key: bytes) -> str:
    if kind == "ip":
        # Leading zeros make no other address.
        value = ".".join(str(int(part)) for part in value.split("."))
    return hashlib.blake2b(f"{kind} {value.lower()}".encode(), key=key, digest_size=16).hexdigest()


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of the new ``text`` and its ``entities``: kind, start and length there, and a keyed digest of the original."""
    secret = hashlib.sha256(key.encode()).digest()
    entity = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])

    @F.arrow_udf("struct<text:string, entities:array<struct<kind:string, start:bigint, length:bigint, digest:string>>>")
    def replace(texts: pa.Array) -> pa.Array:
        new, entities = [], []
        for old in texts.to_pylist():
            changed, found = replace_entities(old, secret)
            new.append(changed)
            entities.append([e | {"digest": _digest(e["kind"], e["original"], secret)} for e in found])
        return pa.StructArray.from_arrays(
            [pa.array(new, pa.string()), pa.array(entities, pa.list_(entity))], ["text", "entities"]
        )

    return replace(text)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the replacements in a new last column ``entities``.

    Null and empty texts stay as they are, with no entities; other columns
    and repeated rows stay. A column already named ``entities`` is replaced.
    """
    rest = [c for c in docs.columns if c != "entities"]
    done = docs.withColumn("entities", pseudonymised(F.col("text"), key))
    return done.select(*[F.col("entities.text").alias(c) if c == "text" else F.col(c) for c in rest],
                       F.col("entities.entities").alias("entities"))


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates (``kind``, ``surrogate``) that stand for more than one original; no rows if all is well.

    Names shortened to an initial are left out, as they stand for several names before and after.
    """
    each = replaced.select("text", F.explode("entities").alias("e")).select(
        "e.kind", F.lower(F.expr("substr(text, int(e.start) + 1, int(e.length))")).alias("surrogate"), "e.digest"
    ).where("kind <> 'short_name'")
    return each.distinct().groupBy("kind", "surrogate").count().where("count > 1").drop("count")


def verified(replaced: DataFrame) -> DataFrame:
    """Store the result of ``with_surrogates`` and return it; fail if a surrogate stands for more than one original."""
    kept = stored(replaced, "surrogates")
    found = surrogate_collisions(kept).take(5)
    if found:
        raise ValueError(f"Surrogates that stand for more than one original: {[tuple(row) for row in found]}")
    return kept
