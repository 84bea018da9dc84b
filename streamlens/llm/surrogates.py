"""Personal data and secrets replaced by surrogates of the same kind, in DataFrame operations only.

Every surrogate comes from a keyed permutation of the strings of its format, so
the same entity always gets the same surrogate and two entities of one format
never share one, anywhere in the corpus and without a table of what was seen.
"""

from __future__ import annotations

import hashlib
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ["password", "passwd", "secret", "token", "api_?key"]
TITLES = ["Mr", "Mrs", "Ms", "Herr", "Frau", "Señor", "Señora", "Monsieur", "Madame", "Господин", "Госпожа"]
#: Given names by gender and script; a name is exchanged for another of its own list.
GIVEN_NAMES = [
    ["James", "John", "Robert", "Michael", "David", "Thomas", "Peter", "Carlos", "Pierre", "Hans"],
    ["Mary", "Anna", "Linda", "Susan", "Laura", "Julia", "Carmen", "Claire", "Petra", "Emma"],
    ["Иван", "Сергей", "Дмитрий", "Алексей", "Николай"],
    ["Ольга", "Елена", "Наталья", "Татьяна", "Ирина"],
]
_WORD = r"\p{Lu}[\p{L}'’-]+"
_GIVEN = "|".join(n for names in GIVEN_NAMES for n in names)
PATTERNS = {
    "email": r"[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}_-]++(?:\.[\p{L}\p{N}_-]++)++",
    "secret": rf"(?i:{'|'.join(LABELS)})\s{{0,2}}[=:]\s{{0,2}}[\"']?[^\s\"',;]{{6,}}",
    "key": r"AKIA[0-9A-Z]{16}\b",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}\b",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b|(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}\b",
    "card": r"\d(?:[ -]?\d){12,18}\b",
    "name": rf"(?:(?:{'|'.join(TITLES)})\.? {_WORD}(?: {_WORD})?|(?:{_GIVEN}) {_WORD})",
}
#: An entity begins where a word could; this is tested first, as it rules out most places.
_START = r"(?<![\p{L}\p{N}_])"
#: A secret's label may also follow an underscore, as in db_password.
ENTITY = (_START + "(?:" + "|".join(p for kind, p in PATTERNS.items() if kind != "secret") + ")|" + r"(?<![\p{L}\p{N}])" + PATTERNS["secret"])
#: What may follow a surname in its word.
_ENDING = "(?:['’]s?|-)$"

DIGITS = "0123456789"
#: Vowels stay vowels, so that a name can still be spoken. Every alphabet has an even number of letters.
SPOKEN = ["aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "áàâéèêëíóòôúùäöü", "аеёиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
          "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψς", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧ"]
#: First and last characters of scripts whose other letters are exchanged among those of their case.
SCRIPTS = [(0xC0, 0x17F), (0x370, 0x3FF), (0x400, 0x45F), (0x531, 0x587), (0x5D0, 0x5EA), (0x620, 0x64A), (0x904, 0x939), (0xE01, 0xE30), (0x10D0, 0x10F0), (0x3041, 0x30FA), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3)]


def _other_letters() -> list[str]:
    """The letters of SCRIPTS that SPOKEN lacks, by script and case."""
    known, found = set("".join(SPOKEN)), []
    for first, last in SCRIPTS:
        for case in ("Ll", "Lu", "Lo"):
            own = [chr(c) for c in range(first, last + 1) if chr(c) not in known and unicodedata.category(chr(c)) == case]
            found.append("".join(own[:len(own) // 2 * 2]))
    return [letters for letters in found if letters]


PLAIN = [DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
HEX = [DIGITS, "abcdef", "ABCDEF"]
WIDE = [*PLAIN, *SPOKEN[4:], *_other_letters()]
NAMES = [*SPOKEN, *(letters for letters in _other_letters() if len(letters) < 500)]
#: An entity beyond this length is replaced by a digest.
LONGEST = 200


def _neighbour(text: Column, alphabets: list[str]) -> Column:
    """``text`` with every letter exchanged for the one beside it, which done twice gives ``text`` again."""
    small = [a for a in alphabets if len(a) < 500]
    return F.translate(text, "".join(small), "".join(a[i ^ 1] for a in small for i in range(len(a))))


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def permute(text: Column, key: str, alphabets: Column, whole: list[str] = WIDE) -> Column:
    """A keyed permutation that keeps length, alphabets and all other characters of ``text``.

    A Feistel network: each half's letters are moved within their alphabets by
    amounts that a digest of the other half gives. A text that it leaves as it is
    trades places with its neighbour, so that no text stands for itself. ``whole`` has the
    letters of all ``alphabets``.
    """
    def moved(half: Column, digest: Column) -> Column:
        def letter(i: Column) -> Column:
            c, by = F.substr(half, i, F.lit(1)), F.conv(F.substr(digest, (i % 31) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            own = F.get(F.filter(alphabets, lambda a: a.contains(c)), F.lit(0))
            return F.coalesce(_let(own, lambda a: F.substr(a, (F.position(c, a) - 1 + by) % F.length(a) + 1, F.lit(1))), c)
        return F.when(F.length(half) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), letter), "")).otherwise("")

    def digest(step: Column, half: Column) -> Column:
        return F.sha2(F.concat(F.lit(f"{key}/"), step.cast("string"), F.lit("/"), half), 256)

    def permuted(text: Column) -> Column:
        cut = F.ceil(F.length(text) / 2).cast("int")
        left, right = F.substr(text, F.lit(1), cut), F.substr(text, cut + 1)
        start = F.struct(left.alias("a"), right.alias("b"), digest(F.lit(0), right).alias("d"))
        step = lambda s, i: _let(moved(s["a"], s["d"]), lambda new: F.struct(s["b"].alias("a"), new.alias("b"), digest(i, new).alias("d")))
        return _let(F.aggregate(F.array(*map(F.lit, range(1, 5))), start, step), lambda end: F.concat(end["a"], end["b"]))

    def moved_on(text: Column) -> Column:
        def traded(new: Column) -> Column:
            beside = lambda t: _let(permuted(t), lambda m: F.when((new == text) | (m == t), m).otherwise(new))
            # Long texts practically never stay as they are.
            return F.when((new != text) & (F.length(text) > 8), new).otherwise(_let(_neighbour(text, whole), beside))
        return _let(permuted(text), traded)

    return _let(text, moved_on)


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number, by the Luhn rule."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.pmod(-F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add), F.lit(10))


def _card(number: Column, key: str) -> Column:
    """Keeps the first digit, the spacing, and whether the check digit is right."""
    bare = lambda text: F.regexp_replace(text, "[ -]", "")

    def exchanged(plain: Column) -> Column:
        body, last = F.substr(plain, F.lit(1), F.length(plain) - 1), F.substr(plain, F.length(plain)).cast("int")
        new = F.concat(F.substr(body, F.lit(1), F.lit(1)), permute(F.substr(body, F.lit(2)), key, F.array(F.lit(DIGITS))))
        return _let(new, lambda n: F.concat(n, F.pmod(_check_digit(n) + last - _check_digit(body), F.lit(10)).cast("string")))

    def spaced(new: Column) -> Column:
        def sign(i: Column) -> Column:
            own = F.substr(number, i, F.lit(1))
            return F.when(own.isin(" ", "-"), own).otherwise(F.substr(new, F.length(bare(F.substr(number, F.lit(1), i))), F.lit(1)))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(number)), sign), "")

    return _let(_let(bare(number), exchanged), spaced)


def _address(ip: Column, key: str) -> Column:
    part = lambda i: F.split(ip, r"\.")[i].cast("long")
    start = F.struct((part(0) * 256 + part(1)).alias("a"), (part(2) * 256 + part(3)).alias("b"))
    end = F.aggregate(F.array(*map(F.lit, range(4))), start, lambda s, step: F.struct(
        s["b"].alias("a"), F.pmod(s["a"] + F.xxhash64(F.lit(key), step, s["b"]), F.lit(65536)).alias("b")))
    octets = lambda e: F.concat_ws(".", *(x.cast("string") for h in ("a", "b") for x in (F.floor(e[h] / 256), F.pmod(e[h], F.lit(256)))))
    return _let(end, octets)


def _name(name: Column, key: str) -> Column:
    """Titles stay, given names change within their gender and script, surnames are permuted."""
    swaps = {}
    for names in GIVEN_NAMES:
        by = 1 + int(hashlib.sha256(f"{key}/{names[0]}".encode()).hexdigest(), 16) % (len(names) - 1)
        swaps |= {n: names[(i + by) % len(names)] for i, n in enumerate(names)}
    given = F.create_map(*(F.lit(x) for pair in swaps.items() for x in pair))
    return F.array_join(F.transform(F.split(name, " "), lambda w: F.when(F.rtrim(w, F.lit(".")).isin(TITLES), w)
                                    .otherwise(F.coalesce(F.try_element_at(given, w), _surname(w, key)))), " ")


def _surname(word: Column, key: str) -> Column:
    stem = F.regexp_replace(word, _ENDING, "")
    return F.concat(permute(stem, key, F.array(*map(F.lit, NAMES)), NAMES), F.regexp_extract(word, _ENDING, 0))


def surnames(text: Column) -> Column:
    """The distinct surnames that a text gives with a title or a given name."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_START + PATTERNS["name"]), F.lit(0)), lambda n: F.split(n, " ")))
    known = [*TITLES, *(n for names in GIVEN_NAMES for n in names)]
    stems = F.transform(F.filter(words, lambda w: ~F.rtrim(w, F.lit(".")).isin(known)), lambda w: F.regexp_replace(w, _ENDING, ""))
    return F.array_distinct(F.filter(stems, lambda w: F.length(w) > 1))


def may_hold_entity(text: Column) -> Column:
    """A quick test that every text with an entity passes, and few others."""
    words = [*TITLES, *(n for names in GIVEN_NAMES for n in names)]
    return text.rlike(f"[@0-9=:]|(?=[{''.join(sorted({w[0] for w in words}))}])(?:{'|'.join(words)})")


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one detected entity."""
    is_a = lambda kind: entity.rlike(f"^(?:{PATTERNS[kind]})$")
    # What stays in front of and behind the part that is exchanged.
    front = (F.when(is_a("email") | is_a("ssn"), "").when(is_a("key"), "AKIA").when(is_a("phone"), F.regexp_extract(entity, r"^(\+1|\+\d\d?|1(?=[ .-])|)", 1))
             .otherwise(F.regexp_extract(entity, r"^(\w+\s*[=:]\s*[\"']?)", 1)))
    back = F.when(is_a("email"), F.regexp_extract(entity, r"(\.[\p{L}\p{N}_-]+)$", 1)).otherwise("")

    def exchanged(ends: Column) -> Column:
        body = F.substr(entity, F.length(ends[0]) + 1, F.length(entity) - F.length(ends[0]) - F.length(ends[1]))
        letters = lambda alphabets: F.array(*map(F.lit, alphabets))
        kinds = F.when(body.rlike("^[0-9a-fA-F]+$"), letters(HEX)).when(body.rlike(r"[^\x00-\x7F]"), letters(WIDE)).otherwise(letters(PLAIN))
        return F.concat(ends[0], _let(kinds, lambda a: permute(body, key, a)), ends[1])

    return (F.when(F.length(entity) > LONGEST, F.sha2(F.concat(F.lit(f"{key}/"), entity), 256)).when(is_a("ip"), _address(entity, key)).when(is_a("card"), _card(entity, key)).when(is_a("name"), _name(entity, key))
            .otherwise(_let(F.array(front, back), exchanged)))


def entities(text: Column) -> Column:
    """All entities of a text, in order; none for a null text."""
    return F.when(may_hold_entity(text), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in column ``text`` replaced; all else, nulls included, stays as it is.

    A surname found in a text is replaced wherever the text has it, also on its own.
    Names without a title or a known given name aren't recognised.
    """
    whole = F.col(text)

    def replaced(own: Column) -> Column:
        alone = F.concat(F.lit(f"{ENTITY}|{_START}(?:"), F.array_join(own, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
        new = lambda found: F.when(found.isNull(), "").when(F.array_contains(own, found), _surname(found, key)).otherwise(surrogate(found, key))
        pieces = lambda pattern: F.zip_with(F.split(whole, pattern), F.regexp_extract_all(whole, pattern, F.lit(0)), lambda kept, found: F.concat(kept, new(found)))
        return F.array_join(_let(F.when(F.size(own) > 0, alone).otherwise(ENTITY), pieces), "")

    return docs.withColumn(text, F.when(may_hold_entity(whole), _let(surnames(whole), replaced)).otherwise(whole))


def shared_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The collision check: surrogates that several entities of ``docs`` have, with those entities' number."""
    found = docs.select(F.explode(entities(F.col(text))).alias("entity")).distinct()
    return found.groupBy(surrogate(F.col("entity"), key).alias("surrogate")).count().where("count > 1")
