"""Personal data replaced by surrogates of the same kind and format.

Entities are found by patterns. Each distinct one gets a surrogate derived from a
secret key, so it is the same wherever it occurs. Digits become digits and letters
become letters of the same case and script, while a name gets one that fits the
gender of its title and its script. Surrogates that collide with each other or
with a real entity are derived again until all differ. A name found with its title
is also replaced where the same document mentions a part of it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinigrid.llm.staging import join_small_or_shuffled, stage

#: Titles that tell a person's gender, in the languages covered.
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "г-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа"]
#: Titles of people of any gender.
OTHER_TITLES = ["Dr", "Prof", "Professor", "Dra", "д-р", "доктор"]

_PHONES = [
    r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{3,4}(?:[ .-]?\d{3,4}|(?:[ .-]\d{2}){2})|(?:[ .-]?\d{2}){4})(?!\.?\d)",  # +33 6 12 34 56 78
    r"(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\d-])",  # (415) 555-2671
    r"(?<![\d.,:/-])0(?=(?:[ /-]?\d){8,11}(?![ /-]?\d))\d{1,4}[ /-]\d{2,8}(?:[ -]\d{2,8}){0,4}",  # 030 1234567
]
#: Patterns in order of precedence. An address begins where a word does, or right after another entity.
PATTERNS = {
    "email": r"(?:(?<![\p{L}\p{N}])|\G)[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": "|".join(_PHONES),
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? \p{{Lu}}[\p{{Ll}}'-]+(?: \p{{Lu}}[\p{{Ll}}'-]+)?",
}
#: Only places where one can begin are tried: digits, signs, starts of words, and ends of other entities.
ANY_ENTITY = rf"(?:(?=[\d+(])|(?<!\p{{L}})|\G)(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar"],
    ("latin", "female"): ["Alma", "Bianca", "Clara", "Diana", "Elena", "Flora", "Hanna", "Irene", "Julia", "Laura", "Marta", "Olivia"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл"],
    ("cyrillic", "female"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Ольга"],
}
#: Syllables that family names are built from, by script.
SYLLABLES = {
    "latin": ["ba", "bel", "cor", "da", "den", "fa", "gar", "hol", "ka", "lan", "lo", "mar", "mon", "ne", "nor", "pa", "ra", "ros", "sal", "tan", "ter", "val", "ve", "win"],
    "cyrillic": ["бо", "ва", "гор", "да", "зо", "кар", "ла", "ли", "мар", "но", "пет", "ро", "са", "тар", "фе", "че"],
}
#: Letters by script and case, for values that keep their shape.
ALPHABETS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
HEX_ALPHABETS = {"[a-f]": "abcdef", "[A-F]": "ABCDEF"}
#: Rounds of deriving anew before giving up; each leaves only the collisions of the one before.
MAX_ROUNDS = 50


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _number(digest: Column, i: Column | int, below: int | Column) -> Column:
    """The ``i``-th pseudo-random number of a hex digest, from 0."""
    start = F.lit(1) + (F.lit(i) if isinstance(i, int) else i) * 5 % 122
    return F.conv(F.substr(digest, start, F.lit(6)), 16, 10).cast("int") % below


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number + 1)


def _same_shape(
    value: Column, digest: Column, fixed_before: Column, fixed_from: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    """Digits as other digits and letters as letters of the same case and script; positions outside the range stay."""

    def swap(c: Column, i: Column) -> Column:
        new = F.when((i < fixed_before) | (i >= fixed_from), c).when(c.rlike("[0-9]"), _number(digest, i, 10).cast("string"))
        for letters, alphabet in alphabets.items():
            new = new.when(c.rlike(letters), F.substr(F.lit(alphabet), _number(digest, i, len(alphabet)) + 1, F.lit(1)))
        return new.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _name(value: Column, secret: str, round_: int) -> Column:
    """Title, given name and family name; each part depends on that part alone, so a name keeps its parts."""
    words = F.split(value, " ")
    title = F.element_at(words, 1)
    male, female = (F.regexp_replace(title, r"\.$", "").isin(titles) for titles in (MALE_TITLES, FEMALE_TITLES))
    digest = lambda part: F.sha2(F.concat(F.lit(f"{secret}|name|{round_}|"), part), 512)
    parts = {}
    for script, syllables in SYLLABLES.items():
        given = digest(F.element_at(words, 2))
        men, women = GIVEN_NAMES[script, "male"], GIVEN_NAMES[script, "female"]
        pick = lambda names: _pick(names, _number(given, 0, len(names)))
        given = F.when(male, pick(men)).when(female, pick(women)).otherwise(pick(men + women))
        own = digest(F.element_at(words, -1))
        family = F.initcap(F.concat(*[_pick(syllables, _number(own, i, len(syllables))) for i in range(4)]))
        if script == "cyrillic":
            family = F.concat(family, F.when(male, "в").otherwise("ва"))
        parts[script] = F.when(F.size(words) > 2, F.concat_ws(" ", title, given, family)).otherwise(F.concat_ws(" ", title, family))
    return F.when(F.element_at(words, -1).rlike(r"\p{IsCyrillic}"), parts["cyrillic"]).otherwise(parts["latin"])


def surrogate(value: Column, secret: str, round_: int = 0) -> Column:
    """The replacement of an entity. E-mail endings and codes of countries stay; an address stays a valid one."""
    kind = _kind(value)
    digest = F.sha2(F.concat(F.lit(f"{secret}|{round_}|"), value), 512)
    nothing, everything = F.lit(0), F.lit(1 << 30)
    ending = F.length(value) - F.length(F.substring_index(value, ".", -1))
    code = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ (-])", 0))
    octets = F.array_join(F.array(*[(_number(digest, i, 254) + 1).cast("string") for i in range(4)]), ".")
    return (
        F.when(kind == "ip", octets)
        .when(kind == "name", _name(value, secret, round_))
        .when(kind == "email", _same_shape(value, digest, nothing, ending))
        .when(kind == "phone", _same_shape(value, digest, code, everything))
        .when(kind == "account", _same_shape(value, digest, F.lit(2), everything))
        .when(kind == "secret", _same_shape(value, digest, nothing, everything, HEX_ALPHABETS))
        .otherwise(_same_shape(value, digest, nothing, everything))
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``value`` and ``surrogate`` for every distinct ``value``: no two alike, and none equal to a real value."""
    entities = stage(entities.select("value").distinct(), "entities")
    waiting, assigned = entities, None
    for round_ in range(MAX_ROUNDS):
        tried = stage(waiting.withColumn("surrogate", surrogate(F.col("value"), secret, round_)), "surrogates")
        free = tried.join(entities.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if assigned is not None:
            free = free.join(assigned.select("surrogate"), "surrogate", "left_anti")
        # Of values with the same surrogate the smallest gets it.
        won = free.groupBy("surrogate").agg(F.min("value").alias("value")).select("value", "surrogate")
        assigned = stage(won if assigned is None else assigned.unionByName(won), "assigned")
        waiting = stage(waiting.join(assigned, "value", "left_anti"), "waiting")
        if waiting.isEmpty():
            return assigned
    raise RuntimeError(f"no free surrogates left after {MAX_ROUNDS} rounds")


def _woven(between: Column, replaced: Column) -> Column:
    """The pieces ``between`` entities with ``replaced`` in their places."""
    return F.array_join(F.flatten(F.zip_with(between, replaced, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _name_parts(known: Column) -> Column:
    """``(part, new)`` for every word of the names among a document's entities, without their titles."""
    names = F.filter(known, lambda e: _kind(e["value"]) == "name")
    words = lambda value: F.slice(F.split(value, " "), 2, 2)
    parts = F.flatten(F.transform(names, lambda e: F.arrays_zip(words(e["value"]).alias("part"), words(e["surrogate"]).alias("new"))))
    return F.array_sort(parts)


def _without_parts(piece: Column, parts: Column) -> Column:
    """``piece`` with the parts of names that stand alone in it replaced."""
    any_part = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.transform(parts, lambda p: p["part"]), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    new = lambda v: F.element_at(F.filter(parts, lambda p: p["part"] == v), 1)["new"]
    return _woven(F.split(piece, any_part, -1), F.transform(F.regexp_extract_all(piece, any_part, F.lit(0)), new))


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates for all entities in ``text``, and their number in ``n_entities`` (replacing such a column).

    Null texts stay null and have none. Parts of names that stand alone are replaced, but not counted. In rows without a key, entities get
    their first surrogate without the check for collisions.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0))
    entities = rows.where("key IS NOT NULL").select("key", F.explode(F.array_distinct(found)).alias("value"))
    entities = stage(entities, "found-entities")
    pairs = entities.join(assign_surrogates(entities, secret), "value")
    known = pairs.groupBy("key").agg(F.collect_set(F.struct("value", "surrogate")).alias("known"))
    known = stage(known, "document-entities")

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.struct(*docs.columns).alias("row"))
    packed = packed.withColumn("values", found)
    joined = join_small_or_shuffled(packed, known, "key", "left", "known").withColumn("names", F.map_from_entries("known"))
    joined = joined.withColumn("parts", _name_parts(F.col("known")))
    between = F.split("text", ANY_ENTITY, -1)
    between = F.when(F.size("parts") > 0, F.transform(between, lambda b: _without_parts(b, F.col("parts")))).otherwise(between)
    replaced = F.transform("values", lambda v: F.coalesce(F.try_element_at("names", v), surrogate(v, secret)))
    changed = F.when(F.size("values") > 0, _woven(between, replaced)).otherwise(F.col("text"))
    columns = [changed.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "n_entities"]
    return joined.select(*columns, F.coalesce(F.array_size("values"), F.lit(0)).alias("n_entities"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, secret: str = "documents") -> DataFrame:
    """Every document with its personal data replaced. Pass a ``secret`` of your own to keep surrogates from being recomputed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, secret)
