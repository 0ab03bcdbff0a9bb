"""Keyed surrogates for personal data in texts, made by built-in functions alone.

Every e-mail address, IP address, telephone, card, account or social-security
number and titled person's name gets a replacement that looks alike: separators,
letter case and length of numbers stay, card and account numbers keep valid check
digits, a name keeps title, gender and script.  Numbers in the form of a card or
account whose check digits are wrong stay as they are.  Where the same text names that
person without the title, by whole name, surname or given name, or with one such as Dr
that tells no gender, the same replacement stands.  A replacement depends on the key and the
entity only, so the same entity reads the same throughout the corpus.  A check over
all distinct entities finds replacements that two of them share, or that name a
real entity, and draws those anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.llm.staging import staged

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP = rf"(?<![0-9.vV])(?<![Vv]ersion )(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])"
_PHONE = (r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
          r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])")
_SSN = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_CARD = (r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,4}(?:[ -][0-9]{3})?"
         r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])")
_IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
_HERS = r"(?:Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Doña|Dra|Госпожа)"
_HIS = r"(?:Mr|Sir|Lord|Herr|Monsieur|Señor|Sr|Don|Господин)"
_TITLES = rf"(?:(?:{_HERS}|{_HIS}|Dr|Doctor|Doktor|Docteur|Doctora|Prof|Professor|Professeur|Profesor|Profesora|Доктор|Профессор)\.? )+"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:[-'’]?\p{Lu}(?:['’]\p{Lu})?\p{Ll}+)*"
_PERSON = rf"(?<!\p{{L}}){_TITLES}{_NAME}(?: {_NAME}){{0,2}}"
ENTITY = "|".join((_EMAIL, _IP, _SSN, _CARD, _PHONE, _IBAN, _PERSON))

# given names by script and gender, and syllables that surnames are made of
_GIVEN = {"latin_f": "Anna Clara Emma Julia Laura Maria Nina Sara Sofia Vera",
          "latin_m": "Adam Daniel David Leo Lucas Martin Max Oscar Simon Thomas",
          "cyrillic_f": "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия",
          "cyrillic_m": "Антон Борис Виктор Глеб Иван Лев Максим Олег Павел Юрий"}
_SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ha ka ke la le lo ma me mo na ne no pa ra re ro sa se ta te to va",
              "cyrillic": "ба бе бо ва ве га го да де до за ка ко ла ле ло ма ме мо на не но па по ра ре ро са се та те то"}


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^{_IP}$"), "ip")
            .when(value.rlike(rf"^{_HERS}\b"), "woman").when(value.rlike(rf"^{_HIS}\b"), "man")
            .when(value.rlike(f"^{_TITLES}"), "person").otherwise("number"))


def _checked(value: Column) -> Column:
    """Whether a value's check digits are right, if it is in the form of a card or account number."""
    plain = F.regexp_replace(value, "[^0-9A-Z]", "")
    card = F.substring(plain, -1, 1) == _check_digit(F.substring(plain, F.lit(1), F.length(plain) - 1))
    return F.when(value.rlike(f"^(?:{_IBAN})$"), _remainder(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))) == 1) \
        .when(value.rlike(f"^(?:{_CARD})$"), card).otherwise(F.lit(True))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, its letters read as 10 to 35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[A-Z]"), a * 100 + F.ascii(c) - 55).otherwise(a * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)


def _canonical(value: Column) -> Column:
    """What two spellings of one entity have in common."""
    return (F.when(value.contains("@"), F.lower(value)).when(value.rlike(f"^{_TITLES}"),
                                                             F.regexp_replace(value, f"^{_TITLES}", ""))
            .when(value.rlike(f"^{_IP}$"), value).otherwise(F.regexp_replace(value, "[^0-9A-Z]", "")))


def _digest(key: str, salt: str, value: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(salt), value, attempt.cast("string")), 256)


def _digits(digest: Column) -> Column:
    return F.translate(digest, "abcdef", "830571")


def _pick(items: str, digest: Column, at: int) -> Column:
    values = items.split()
    return F.element_at(F.array(*map(F.lit, values)),
                        (F.conv(F.substring(digest, at, 6), 16, 10).cast("int") % len(values)) + 1)


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number valid."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
        .otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, x: a + x), F.lit(10)).cast("string")


def _number(value: Column, key: str, attempt: Column) -> Column:
    """Every digit but the first anew, all else as it stands."""
    plain = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(plain)
    drawn = F.concat(F.substring(plain, 1, 1), _digits(_digest(key, "number", _canonical(value), attempt)))
    body = F.substring(drawn, F.lit(1), n - 1)
    valid = (n >= 13) & (F.substring(plain, -1, 1) == _check_digit(F.substring(plain, F.lit(1), n - 1)))
    digits = F.when(valid, F.concat(body, _check_digit(body))).otherwise(F.substring(drawn, F.lit(1), n))
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.split(digits, ""),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _account(value: Column, key: str, attempt: Column) -> Column:
    """Every digit of an account number anew, with check digits that fit."""
    plain = F.regexp_replace(value, " ", "")
    country, body = F.substring(plain, 1, 2), F.substr(plain, F.lit(5))
    drawn = F.split(_digits(_digest(key, "account", plain, attempt)), "")
    new = F.array_join(F.transform(F.split(body, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.get(drawn, i)).otherwise(c)), "")
    check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    return F.array_join(F.zip_with(F.split(value, "[A-Z0-9]", -1), F.split(F.concat(country, check, new), ""),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _email(value: Column, key: str, attempt: Column) -> Column:
    """Letters for letters and digits for digits before the @, a reserved domain after it."""
    name, domain = F.substring_index(value, "@", 1), F.lower(F.substring_index(value, "@", -1))
    digest = _digest(key, "email", F.lower(value), attempt)
    letters = F.split(F.repeat(F.translate(digest, "0123456789abcdef", "etaoinshrdlumkpb"), 5), "")
    digits = F.split(F.repeat(_digits(F.reverse(digest)), 5), "")
    at = lambda array, i: F.element_at(array, F.pmod(i, F.lit(320)) + 1)
    drawn = F.transform(F.split(name, ""), lambda c, i: F.when(c.rlike("[0-9]"), at(digits, i)).when(
        c.rlike("[a-z]"), at(letters, i)).when(c.rlike("[A-Z]"), F.upper(at(letters, i))).otherwise(c))
    more = F.when(attempt > 3, F.concat(F.lit("."), attempt.cast("string"))).otherwise(F.lit(""))
    place = F.substring(_digits(_digest(key, "domain", domain, F.lit(0))), 1, 6)
    return F.concat(F.array_join(drawn, ""), more, F.lit("@mail"), place, F.lit(".example.org"))


def _ip(value: Column, key: str, attempt: Column) -> Column:
    digest = _digest(key, "ip", value, attempt)
    parts = [(F.conv(F.substring(digest, 1 + 4 * k, 4), 16, 10).cast("int") % 223 + 1).cast("string") for k in range(4)]
    return F.concat_ws(".", *parts)


def _person(value: Column, key: str, attempt: Column) -> Column:
    title = F.rtrim(F.regexp_extract(value, f"^{_TITLES}", 0))
    names = F.split(_canonical(value), " ")
    digest = _digest(key, "surname", F.element_at(names, -1), attempt)
    given = _digest(key, "given", F.element_at(names, 1), F.lit(0))
    # where a title such as Dr tells no gender, the ending of the given name mostly does
    hers = value.rlike(rf"^{_HERS}\b") | (~value.rlike(rf"^{_HIS}\b") & F.element_at(names, 1).rlike("(?:a|e|ie|lyn|а|я)$"))
    cyrillic = value.rlike(r"\p{IsCyrillic}$")

    def name(script: str) -> Column:
        first = F.when(hers, _pick(_GIVEN[f"{script}_f"], given, 1)).otherwise(_pick(_GIVEN[f"{script}_m"], given, 1))
        last = F.initcap(F.concat(*[_pick(_SYLLABLES[script], digest, 1 + 7 * k) for k in range(4)]))
        return F.concat_ws(" ", title, F.when(F.size(names) > 1, first), last)

    return F.when(cyrillic, name("cyrillic")).otherwise(name("latin"))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; each ``attempt`` gives another."""
    kind = _kind(value)
    return (F.when(kind == "email", _email(value, key, attempt)).when(kind == "ip", _ip(value, key, attempt))
            .when(kind.isin("woman", "man", "person"), _person(value, key, attempt))
            .when(value.rlike(f"^(?:{_IBAN})$"), _account(value, key, attempt)).otherwise(_number(value, key, attempt)))


def _names(person: Column) -> Column:
    """The ways to mention a titled person without the title: the whole name, the surname and the given name."""
    name = _canonical(person)
    return F.array(name, F.substring_index(name, " ", -1), F.substring_index(name, " ", 1))


def _with_mentions(entities: Column) -> Column:
    """A pattern of all entities of a text and the later mentions of its persons, longest names first."""
    names = F.array_distinct(F.flatten(F.transform(F.filter(entities, _is_person), _names)))
    longest = F.transform(F.sort_array(F.transform(names, lambda n: F.struct(F.length(n).alias("n"), n.alias("name"))), False),
                          lambda x: x["name"])
    return F.when(F.size(names) > 0, F.concat(F.lit(f"{ENTITY}|(?<!\\p{{L}})(?:"), F.array_join(longest, "|"),
                                              F.lit(r")(?!\p{L}|[-'’]\p{Lu})"))).otherwise(F.lit(ENTITY))


def _is_person(value: Column) -> Column:
    return value.rlike(f"^{_TITLES}")


def _has_gender(value: Column) -> Column:
    return value.rlike(rf"^(?:{_HERS}|{_HIS})\b")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the column ``text_col``; texts without personal data stay as they are.

    A null text stays null.  Rows and all other columns are unchanged.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    entities = staged(docs.select(F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(found)).alias("value"))
                      .where(_checked(F.col("value"))), "entities")
    redrawn = _redrawn(entities, key)
    # one struct beside the given columns, under a name that none of them has
    extra = "_".join(["found", *docs.columns])
    if redrawn is None:
        marked = docs.select("*", F.struct(found.alias("values"), F.lit(None).cast("map<string,int>").alias("attempts"))
                             .alias(extra))
    else:
        by_text = entities.join(redrawn, "value").groupBy("text_key").agg(
            F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("attempts"))
        by_text = staged(by_text, "redrawn").select(F.col("text_key").alias(f"{extra}_key"),
                                                    F.col("attempts").alias(f"{extra}_map"))
        marked = docs.join(by_text, F.xxhash64(text) == F.col(f"{extra}_key"), "left").select(
            *[docs[c] for c in docs.columns],
            F.struct(found.alias("values"), F.col(f"{extra}_map").alias("attempts")).alias(extra))
    values, attempts = F.col(f"{extra}.values"), F.col(f"{extra}.attempts")

    def new(value: Column) -> Column:
        attempt = F.coalesce(F.get(F.array(F.try_element_at(attempts, value)), F.lit(0)), F.lit(0))
        return F.when(_checked(value), surrogate(value, key, attempt)).otherwise(value)

    pattern = _with_mentions(values)
    # persons whose title tells their gender come first, and lend their new names to the others
    persons = F.concat(F.filter(values, _has_gender), F.filter(values, lambda v: _is_person(v) & ~_has_gender(v)))
    mentions = F.flatten(F.zip_with(persons, F.transform(persons, new), lambda p, q: F.zip_with(
        _names(p), _names(q), lambda a, b: F.struct(a.alias("old"), b.alias("new")))))
    every = F.when(F.exists(values, _is_person), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(values)
    # the one-element array has the mentions worked out once a text
    named = lambda known, name: F.get(F.filter(known, lambda m: m["old"] == name), F.lit(0))["new"]
    drawn = F.get(F.transform(F.array(mentions), lambda known: F.transform(every, lambda v: F.when(
        _is_person(v) & ~_has_gender(v), F.concat(F.regexp_extract(v, f"^{_TITLES}", 0), named(known, _canonical(v))))
        .otherwise(F.coalesce(named(known, v), new(v))))), F.lit(0))
    # what stands between the entities, and the surrogates in their places
    rebuilt = F.array_join(F.zip_with(F.split(text, pattern, -1), drawn,
                                      lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return marked.select(*[F.when(F.size(values) > 0, rebuilt).otherwise(text).alias(c) if c == text_col else F.col(c)
                           for c in docs.columns])


def _redrawn(entities: DataFrame, key: str) -> DataFrame | None:
    """Entities (``value``) that need another ``attempt`` than 0 for a surrogate of their own; None if there are none."""
    kinds = entities.select("value").distinct().select(
        "value", F.concat_ws(":", _kind(F.col("value")), _canonical(F.col("value"))).alias("entity"))
    drawn = staged(kinds.withColumn("attempt", F.lit(0)), "surrogates")
    changed = False
    while True:
        named = drawn.select("*", surrogate(F.col("value"), key, F.col("attempt")).alias("new"))
        named = named.withColumn("reads", F.concat_ws(":", _kind(F.col("new")), _canonical(F.col("new"))))
        owners = named.groupBy("reads").agg(F.min(F.struct("attempt", "entity")).alias("owner"),
                                            F.count_distinct("entity").alias("n")).where("n > 1")
        shared = named.join(owners, "reads").where("entity != owner.entity").select("entity")
        real = named.select("entity", "reads").join(kinds.select(F.col("entity").alias("reads")).distinct(), "reads",
                                                    "left_semi").select("entity")
        again = staged(shared.unionByName(real).distinct(), "surrogate-clashes")
        if not again.take(1):
            return drawn.where("attempt > 0").select("value", "attempt") if changed else None
        changed = True
        drawn = staged(drawn.join(again.withColumn("clash", F.lit(1)), "entity", "left").select(
            "value", "entity", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")), "surrogates")
