"""Keyed surrogates for personal data in texts.

Emails, phone, card, account and social security numbers, network addresses, secrets and names
after a title are replaced by values of the same kind and format. A surrogate depends only on the key and the
entity, so an entity has the same one wherever it occurs and however it is spelled. Given names
and surnames have surrogates of their own, and where a text has a name after a title, its words
are replaced in the rest of that text too. Numbers are replaced by a keyed
permutation of all numbers of that length, so two numbers never meet; the other kinds are
checked for collisions over the whole corpus. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import bind, materialize

#: Titles that tell the gender of the name after them.
WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
MEN = "Mr|Herr|Señor|Monsieur|Господин"
TITLES = f"{WOMEN}|{MEN}|Dr|Prof"
#: Endings of given names for surrogates, by gender and script; 16 each, one per hexadecimal digit.
GIVEN = {
    ("women", "latin"): "Ada Bea Cora Dora Edna Flora Greta Hanna Ida Jana Karla Lena Mona Nora Olga Paula",
    ("men", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Kurt Leon Max Noah Otto Paul",
    ("women", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Раиса Софья Юлия",
    ("men", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Юрий",
}
#: Letters of a name before its ending; 12 allow for some 10^12 given names of each gender.
NAME_LETTERS, LONGEST_NAME = 12, 32
#: Country codes of one and two digits; all others have three.
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: A digit of a phone number with the separators before it.
_DIGIT = r"(?:\)?[ ./-]?\(?\d)"
#: Numbers of countries with one length end there; others have 8 to 15 digits in groups of any size.
PHONE = rf"(?<![\d+])\+(?:(?:[17]|44){_DIGIT}{{10}}|3[134]{_DIGIT}{{9}}|\d{_DIGIT}{{7,14}})(?!\d)"
HEX = "[0-9a-fA-F]{1,4}"
#: One pattern per kind. No pattern can begin inside a longer run of its own characters.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?i:(?<=\b(?:token|secret|password|api_key|apikey)\s{0,3}[=:]\s{0,3}[\"']?))[A-Za-z0-9+/_-]{16,}",
    "phone": PHONE,
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "national": r"(?<![\d+.-])(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\d{3}-\d{2}-\d{4})(?![\d-]|\.\d)",
    "address6": rf"(?<![\w:])(?=[a-fA-F:]*\d){HEX}(?:(?::{HEX}){{7}}|(?::{HEX}){{0,5}}:(?::{HEX}){{1,6}})(?![\w:])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d{1,2})\.){3}(?:25[0-5]|2[0-4]\d|1?\d{1,2})(?!\.?\d)",
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
#: Group 1 holds a secret: secrets can have the form of other kinds, all others tell their kind by form.
ANY = "|".join(f"({pattern})" if kind == "secret" else pattern for kind, pattern in KINDS.items())
KEYWORD = r"(?i:token|secret|password|api_?key)"
#: A cheap first look: texts without any of these have no entity.
HINT = rf"[@0-9]|{KEYWORD}|{TITLES}"


def kind_of(entity: Column) -> Column:
    """Kind of a detected entity that is neither secret nor part of a name, from its form."""
    return (F.when(entity.contains("@"), "email").when(entity.startswith("+"), "phone")
            .when(entity.rlike(rf"^(?:{KINDS['address']})$"), "address").when(entity.contains(":"), "address6")
            .when(entity.rlike(r"^(?:[A-Z]{2}\d{2}|[\d(][\d(). -]{9,18}$)"), "card")
            .when(entity.rlike(rf"^(?:{TITLES})\.? "), "name").otherwise("mention"))


def canonical(entity: Column, kind: Column) -> Column:
    """What spellings of one entity share: case of emails, separators of numbers."""
    return (F.when(kind.isin("email", "address6"), F.lower(entity)).when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).otherwise(entity))


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), *parts), 512)


def _number(key: str, step: int, value: Column, size: Column) -> Column:
    """A keyed number below ``size``."""
    return F.pmod(F.conv(F.substring(_digest(key, F.lit(str(step)), value.cast("string")), 1, 15), 16, 10).cast("bigint"), size)


def _permute(key: str, high: Column, low: Column, high_size: Column, low_size: Column) -> Column:
    """A keyed permutation of pairs: each round adds to one half a number drawn from the other."""
    def mix(step: int) -> Column:
        if step == 4:
            return F.array(F.struct(high.alias("a"), low.alias("b")))
        return F.transform(mix(step + 1), lambda x: F.struct(
            x.a.alias("a"), F.pmod(x.b + _number(key, step, x.a, low_size), low_size).alias("b")) if step % 2 else F.struct(
            F.pmod(x.a + _number(key, step, x.b, high_size), high_size).alias("a"), x.b.alias("b")))
    return F.get(mix(0), F.lit(0))


def _digits(key: str, entity: Column) -> Column:
    """The entity with its digits permuted and everything else in place. A ``+`` country code stays."""
    head = F.regexp_extract(entity, rf"^\+(?:{COUNTRY})", 0)
    rest = F.substring(entity, F.length(head) + 1, F.length(entity))
    return F.concat(head, bind(rest, lambda r: bind(F.regexp_replace(r, r"\D", ""), lambda digits: (
        F.when(F.length(digits) >= 2, _refilled(key, r, digits)).otherwise(r)))))


def _refilled(key: str, rest: Column, digits: Column) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    low = F.length(digits) - half
    mixed = _permute(key, F.substring(digits, F.lit(1), half).cast("bigint"), F.substring(digits, half + 1, low).cast("bigint"), power(half), power(low))
    new = bind(mixed, lambda x: F.concat(F.lpad(x.a.cast("string"), half, "0"), F.lpad(x.b.cast("string"), low, "0")))
    return bind(new, lambda n: F.aggregate(F.split(rest, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s.out, F.substring(n, s.next, F.lit(1))).alias("out"), (s.next + 1).alias("next")))
        .otherwise(F.struct(F.concat(s.out, c).alias("out"), s.next.alias("next"))), lambda s: s.out))


def _address(key: str, entity: Column) -> Column:
    part = lambda i: F.get(F.split(entity, r"\."), F.lit(i)).cast("bigint")
    mixed = _permute(key, part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536))
    show = lambda x: F.concat_ws(".", F.floor(x / 256), x % 256)
    return bind(mixed, lambda x: F.concat_ws(".", show(x.a), show(x.b)))


def _letters(digest: Column, start: int, n: int) -> Column:
    """Pronounceable letters from hexadecimal digits: a consonant, then a vowel, and so on."""
    return F.concat(*[F.translate(F.substring(digest, start + i, 1), "0123456789abcdef", "aeiouaeiouaeioua" if i % 2 else "bcdfghjklmnprstv") for i in range(n)])


def _name(kind: Column, woman: Column, word: Column, digest: Column, letters: int) -> Column:
    """A given name or surname; gender follows the title, script the word's letters."""
    cyrillic, place = word.rlike(r"\p{IsCyrillic}"), F.conv(F.substring(digest, 1, 1), 16, 10).cast("int")
    pick = lambda who, script: F.get(F.split(F.lit(GIVEN[who, script].lower()), " "), place)
    script = lambda latin: F.when(cyrillic, F.translate(latin, "aeioubcdfghjklmnprstv", "аеиоубцдфгхжклмнпрств")).otherwise(latin)
    given = F.concat(script(_letters(digest, 2, letters)), F.when(cyrillic, F.when(woman, pick("women", "cyrillic")).otherwise(pick("men", "cyrillic"))).otherwise(
        F.when(woman, pick("women", "latin")).otherwise(pick("men", "latin"))))
    family = F.concat(script(_letters(digest, 2, letters + 2)), F.when(~cyrillic, "").when(woman, "ова").otherwise("ов"))
    return F.initcap(F.when(kind == "given", given).otherwise(family))


def _secret(entity: Column, digest: Column) -> Column:
    """Same length; hexadecimal stays so, other secrets keep the class of each character."""
    long = F.repeat(digest, 1 + F.floor(F.length(entity) / 128).cast("int"))
    hexed = F.substring(long, F.lit(1), F.length(entity))
    classed = F.array_join(F.transform(F.split(entity, ""), lambda c, i: bind(F.substring(long, i + 1, F.lit(1)), lambda h: (
        F.when(c.rlike("[0-9]"), F.translate(h, "abcdef", "012345")).when(c.rlike("[a-z]"), F.translate(h, "0123456789", "ghijklmnop"))
        .when(c.rlike("[A-Z]"), F.upper(F.translate(h, "0123456789", "ghijklmnop"))).otherwise(c)))), "")
    return F.when(entity.rlike("^[0-9a-f]+$"), hexed).when(entity.rlike("^[0-9A-F]+$"), F.upper(hexed)).otherwise(classed)


def _hexadecimal(entity: Column, digest: Column) -> Column:
    """The entity with other hexadecimal digits."""
    return F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c == ":", c).otherwise(F.substring(digest, i + 1, F.lit(1)))), "")


def surrogate(entity: Column, key: str, retries: dict[str, int] | None = None, kind: Column | None = None, woman: Column | None = None,
              letters: int = NAME_LETTERS, numbers: bool = True) -> Column:
    """The keyed replacement of a detected entity, whose form tells the kind if none is given.

    Names are replaced word by word, as ``given`` or ``family``; ``woman`` tells their gender.
    ``retries`` numbers further attempts by canonical form, and ``letters`` is the length of names.
    Without ``numbers`` the expression is smaller, and wrong for kinds that are permuted.
    """
    def made(x: Column) -> Column:
        domain = F.lower(F.substring_index(x.entity, "@", -1))
        email = F.concat(_letters(x.digest, 1, 20), F.lit("@"), bind(_digest(key, domain), lambda d: _letters(d, 1, 8)), F.lit("."), F.substring_index(domain, ".", -1))
        new = F.when(x.kind == "email", email).when(x.kind == "address6", _hexadecimal(x.entity, x.digest))
        if numbers:
            new = new.when(x.kind == "address", _address(key, x.entity)).when(x.kind.isin("phone", "card"), _digits(key, x.entity))
        return (new.when(x.kind.isin("given", "family"), _name(x.kind, F.lit(False) if woman is None else woman, x.entity, x.digest, letters))
                .otherwise(_secret(x.entity, x.digest)))

    def drawn(x: Column) -> Column:
        attempt = F.lit("0")
        for form, n in (retries or {}).items():
            attempt = F.when(x.form == form, str(n)).otherwise(attempt)
        return F.struct(x.entity.alias("entity"), x.kind.alias("kind"), _digest(key, x.kind, x.form, attempt).alias("digest"))

    told = F.struct(entity.alias("entity"), (kind_of(entity) if kind is None else kind).alias("kind"))
    named = bind(told, lambda e: F.struct(e.entity.alias("entity"), e.kind.alias("kind"), canonical(e.entity, e.kind).alias("form")))
    return bind(bind(named, drawn), made)


def _name_parts(entity: Column) -> Column:
    """The words of a name after a title: a surname, or a given name and a surname."""
    words = F.split(F.regexp_replace(entity, rf"^(?:{TITLES})\.? ", ""), " ")
    woman = entity.rlike(rf"^(?:{WOMEN})\b")
    return bind(words, lambda found: F.transform(found, lambda word, i: F.struct(
        word.alias("entity"), F.when(i + 1 < F.size(found), "given").otherwise("family").alias("kind"), woman.alias("woman"))))


def _people(text: Column) -> Column:
    """Words of the names after titles in a text, without those it also has in lower case."""
    names = F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0))
    small = F.regexp_extract_all(text, F.lit(r"(?<!\p{L})\p{Ll}+(?!\p{L})"), F.lit(0))
    uncommon = lambda found: bind(F.array_intersect(F.transform(found, lambda x: F.lower(x.entity)), small), lambda common: (
        F.filter(found, lambda x: ~F.array_contains(common, F.lower(x.entity)))))
    return F.when(text.rlike(KINDS["name"]), bind(F.array_distinct(F.flatten(F.transform(names, _name_parts))), uncommon)).otherwise(F.array().cast(PARTS))


PARTS = "array<struct<entity:string,kind:string,woman:boolean>>"


def _found(text: Column) -> Column:
    """``pattern`` of the entities of a text, and for each of them its ``title`` and ``parts`` with their kinds."""
    def matched(x: Column) -> Column:
        secrets = F.when(text.rlike(KEYWORD), F.regexp_extract_all(text, x.pattern, F.lit(1))).otherwise(F.array().cast("array<string>"))

        def parts(entity: Column, secret: Column) -> Column:
            kind = F.when(secret != "", "secret").otherwise(kind_of(entity))
            return bind(kind, lambda k: F.struct(
                F.when(k == "name", F.regexp_extract(entity, rf"^(?:{TITLES})\.? ", 0)).otherwise("").alias("title"),
                F.when(k == "name", _name_parts(entity)).when(k == "mention", F.slice(F.filter(x.people, lambda p: p.entity == entity), 1, 1))
                .otherwise(F.array(F.struct(entity.alias("entity"), k.alias("kind"), F.lit(False).alias("woman")))).alias("parts")))

        return F.struct(x.pattern.alias("pattern"), F.zip_with(F.regexp_extract_all(text, x.pattern, F.lit(0)), secrets, parts).alias("entities"))

    words = lambda people: F.array_join(F.transform(people, lambda p: p.entity), "|")
    pattern = lambda people: F.when(F.size(people) > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), words(people), F.lit(r")(?!\p{L})"))).otherwise(ANY)
    return bind(bind(_people(text), lambda people: F.struct(people.alias("people"), pattern(people).alias("pattern"))), matched)


def distinct_entities(docs: DataFrame, text: str) -> DataFrame:
    """(entity, kind, woman) of all entities of ``docs`` whose surrogates could collide."""
    value = F.col(text)
    found = docs.where(value.rlike(HINT)).select(F.explode(F.flatten(F.transform(_found(value).entities, lambda x: x.parts))).alias("part"))
    return found.select("part.*").where(F.col("kind").isin("email", "given", "family", "secret", "address6")).distinct()


def colliding(entities: DataFrame, key: str, retries: dict[str, int], letters: int, limit: int) -> list[str]:
    """Canonical forms, all but the first of each group, whose surrogates are equal; at most ``limit`` + 1."""
    entity, kind = F.col("entity"), F.col("kind")
    new = bind(surrogate(entity, key, retries, kind, F.col("woman"), letters, numbers=False), lambda made: canonical(made, kind))
    groups = entities.select(canonical(entity, kind).alias("form"), new.alias("new")).groupBy("new").agg(F.array_sort(F.collect_set("form")).alias("forms"))
    again = groups.where(F.size("forms") > 1).select(F.explode(F.slice("forms", 2, limit + 1)).alias("form"))
    return [r.form for r in again.distinct().limit(limit + 1).collect()]


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", max_retries: int = 100, letters: int = NAME_LETTERS) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of entities.

    ``n_replaced`` is replaced if present. Texts without personal data stay as they are; a
    null text stays null with 0 entities. Distinct entities keep distinct surrogates: those
    that collide are drawn again, until none do. If more than ``max_retries`` do, all names get
    longer, which makes thousands of times as many.
    """
    entities, retries = materialize(distinct_entities(docs, text), "entities"), {}
    while forms := colliding(entities, key, retries, letters, max_retries):
        if len(retries | dict.fromkeys(forms)) > max_retries and letters < LONGEST_NAME:
            letters, retries = letters + 4, {}
        else:
            retries |= {form: retries.get(form, 0) + 1 for form in forms}
    value = F.col(text)
    replaced = lambda x: F.concat(x.title, F.array_join(F.transform(x.parts, lambda p: surrogate(p.entity, key, retries, p.kind, p.woman, letters)), " "))
    # What lies between the entities, and the entities' surrogates, in turn.
    new = bind(_found(value), lambda found: F.struct(F.size(found.entities).alias("n"), F.array_join(F.zip_with(
        F.split(value, found.pattern, -1), F.transform(found.entities, replaced), lambda gap, entity: F.concat(gap, F.coalesce(entity, F.lit("")))), "").alias("text")))
    done = docs.withColumn(text, F.when(value.rlike(HINT), new).otherwise(F.struct(F.lit(0).alias("n"), value.alias("text"))))
    return done.withColumns({"n_replaced": value.n, text: value.text})
