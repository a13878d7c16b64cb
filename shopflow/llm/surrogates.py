"""Surrogates for personal data and secrets.

Every detected value is replaced by one of the same type: a name by a name of the
same gender and script, a number by one with the same punctuation, an address by a
valid address. Replacements follow from a key, so they cannot be undone without it.
A value gets the same replacement wherever and however it is written, and a check
over all values makes sure that different values keep different replacements.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

#: Titles before names, by the gender that they tell.
TITLES = {"female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
          "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]}
_TITLE = r"(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? (?:(?:Prof|Dra?)\.? )*"
#: A word of a name without a possessive ending, or an initial; small words may stand between them.
_NAME_WORD = r"(?:\p{Lu}(?:['’-]?[\p{L}\p{M}])+(?<!['’]s)|\p{Lu}\.)"
_BETWEEN = r"(?:(?:von|vom|van|zu|zur|der|den|de|del|la|las|los|du|des|le|y) )*"

#: Not where digits grouped by thousands read as an amount (12.500.000, 10 000 000, 250 000 000).
_NO_AMOUNT = (r"(?<!\d\.)(?!\d\d(?<mark>[ .])\d{3}\k<mark>\d{3}(?!\d)|\d{3}[ .]\d{3}[ .]000(?!\d)"
              r"|[1-5]\d\d\.\d{3}\.\d{3}(?!\d)|\d{3}(?:\.\d{3}){3})")

#: Telephone numbers as written in English, French, German and Spanish.
PHONES = [
    r"\+1(?:[ ().-]{0,2}\d){10}(?!\d)",
    r"\+3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?!\d)",
    _NO_AMOUNT + r"(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)",
    r"\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\d)",
    r"0\d(?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}(?!\d)",
    r"(?=(?:[ ()/-]{0,3}\d){8})\(?0\d{1,5}\)?(?: ?[/-] ?| )?\d{3,9}(?:[ -]\d{2,5}){0,3}(?!\d)",
    r"[6-9]\d{2} \d{2} \d{2} \d{2}(?!\d)",
    r"[89]\d \d{3} \d{2} \d{2}(?!\d)",
    r"[67]\d{8}(?!\d)",
    r"\(?[2-9]\d{2}\)? ?[2-9]\d{2}[ .-]?\d{4}(?!\d)",
]

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|\d{1,2})"

#: What is looked for, in order of precedence.
PATTERNS = {
    "email": r"[\p{L}\p{M}\p{N}_.+-]+@[\p{L}\p{M}\p{N}_-]+(?:\.[\p{L}\p{M}\p{N}_-]+)+",
    "secret": r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[\w/+-]{8,}",
    "access_key": r"AKIA[0-9A-Z]{16}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<!(?i:version|release|\bv) ?){_BYTE}(?:\.{_BYTE}){{3}}(?![\d.]*\d)",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)|3\d{3}[ -]?\d{6}[ -]?\d{4,5}(?!\d)",
    "phone": "|".join(PHONES),
    "id_number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "name": _TITLE + _BETWEEN + _NAME_WORD + "(?: " + _BETWEEN + _NAME_WORD + ")*",
}
#: Each place is tried once, and only where a value can begin.
_START = r"(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_(+])"
DETECTED = _START + "(?:" + "|".join(PATTERNS.values()) + ")"
#: The beginning of a value that stays: what it is, a country or an issuer.
STAYS = {"secret": r"^.*?[=:] ?[\"']?", "access_key": "^AKIA", "iban": "^[A-Z]{2}", "phone": r"^\+\d", "card": r"^\d"}

#: Letters that made-up names are built from, by script.
NAME_LETTERS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бдфгклмнпрствз", "аеиоу")}


def _check_digit(number: Column) -> Column:
    """The last digit of a card number, from the digits before it."""
    digits = F.transform(F.reverse(F.split(number, "")), lambda d, k: (
        F.when(k % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))))
    return F.pmod(-F.aggregate(digits, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def _kind(found: Column) -> Column:
    """What a mention is. One that has no pattern of its own is a name without title."""
    return F.coalesce(*(F.when(found.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()), F.lit("name"))


def _name_parts(found: Column) -> Column:
    """``kind``, ``value`` and ``word`` of each word of a name with title."""
    words = F.split(F.regexp_replace(found, f"^{_TITLE}", ""), " ")
    gender = F.when(found.rlike(rf"^(?:{'|'.join(TITLES['female'])})\b"), "female name").otherwise("male name")
    return F.transform(words, lambda w, k: F.struct(
        F.when(k == F.size(words) - 1, "surname").otherwise(gender).alias("kind"), F.lower(w).alias("value"), w.alias("word")))


def _with_names(names: Column) -> Column:
    """``DETECTED`` and the given names wherever they stand, also before an ending s; null without names."""
    words = F.array_distinct(F.filter(F.transform(names, lambda n: n["word"]), lambda w: w.rlike(f"^{_NAME_WORD}$") & ~w.endswith(".")))
    plain = F.concat(F.lit(DETECTED + "|" + _START + "(?:"), F.array_join(words, "|"), F.lit(r")(?=s?(?![\p{L}\p{N}_]))"))
    return F.when(F.size(words) > 0, plain)


def _parts(found: Column, names: Column) -> Column:
    """What a mention names: ``kind`` and the ``value`` without its way of writing.

    A name gives one part per word, so a surname alone still meets its bearer. One
    without title is the same part as in ``names``, those with title in its text.
    Digits in the form of a card whose last one does not check the others are a plain
    ``number``, which is nobody's.
    """
    kind = _kind(found)
    titled = F.when(found.rlike(f"^{_TITLE}"), _name_parts(found)).otherwise(
        F.slice(F.filter(names, lambda n: n["word"] == found), 1, 1))
    plain = F.when(kind.isin("phone", "card", "id_number"), F.regexp_replace(found, r"[^\d+]", "")).when(
        kind == "iban", F.replace(found, F.lit(" "), F.lit(""))).when(kind == "email", F.lower(found)).otherwise(found)
    rest = F.substring(plain, F.lit(1), F.length(plain) - 1)
    kind = F.when((kind == "card") & (F.when(kind == "card", _check_digit(rest)) != F.right(plain, F.lit(1))), "number").otherwise(kind)
    return F.when(kind == "name", F.transform(titled, lambda n: F.struct(n["kind"].alias("kind"), n["value"].alias("value")))).otherwise(
        F.array(F.struct(kind.alias("kind"), plain.alias("value"))))


def _surrogate(key: str) -> Column:
    """A replacement for ``value`` of ``kind``; ``attempt`` gives another one."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, F.col("attempt").cast("string")), 512)

    def byte(k: Column | int) -> Column:
        """The digest's bytes over and over."""
        at = F.lit(k) if isinstance(k, int) else k
        return F.conv(F.substring(digest, F.pmod(at, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def pick(letters: str, k: Column) -> Column:
        return F.substring(F.lit(letters), F.pmod(byte(k), F.lit(len(letters))) + 1, F.lit(1))

    # The same classes of characters in the same places, but for what stays.
    head = reduce(lambda a, b: a.when(kind == b[0], F.regexp_extract(value, b[1], 0)), STAYS.items(), F.when(F.lit(False), ""))
    head = F.coalesce(head, F.lit(""))
    tail = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    body = F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))
    hexadecimal = body.rlike("^[0-9a-f]+$")
    changed = F.transform(F.split(body, ""), lambda c, k: (
        F.when(c.rlike("[0-9]"), F.pmod(byte(k), F.lit(10)).cast("string"))
        .when(c.rlike("[a-z]") & hexadecimal, pick("abcdef", k))
        .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", k))
        .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k))
        .when(c.rlike(r"[\p{L}\p{M}]"), pick("abcdefghijklmnopqrstuvwxyz", k)).otherwise(c)))
    same_shape = F.concat(head, F.array_join(changed, ""), tail)
    shortened = F.substring(same_shape, F.lit(1), F.length(value) - 1)
    card = F.concat(shortened, F.when(kind == "card", _check_digit(shortened)))
    address = F.array_join(F.array(*((F.pmod(byte(k), F.lit(254)) + 1).cast("string") for k in range(4))), ".")

    def name(script: str) -> Column:
        consonants, vowels = NAME_LETTERS[script]
        syllables = F.transform(F.sequence(F.lit(0), F.col("attempt") + 2), lambda k: F.concat(pick(consonants, 2 * k), pick(vowels, 2 * k + 1)))
        ending = F.when(kind == "female name", vowels[0]).when(kind == "male name", consonants[7]).otherwise(consonants[9])
        return F.initcap(F.concat(F.regexp_replace(F.array_join(syllables, ""), ".$", ""), ending))

    return (F.when(kind == "ip", address).when(kind == "card", card)
            .when(kind.endswith("name"), F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
            .otherwise(same_shape))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of distinct values, all surrogates of a kind distinct.

    Of values that meet in one surrogate the first keeps it and the others try
    another, as does a value whose surrogate is itself, until none is left.
    """
    given = stored(values.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
                   .withColumn("surrogate", _surrogate(key)), "surrogates")
    while True:
        holder = given.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("holder"), F.count("*").alias("n"))
        shared = holder.where("n > 1").select("kind", "surrogate", "holder")
        clash = F.coalesce(F.col("holder") != F.col("value"), F.lit(False)) | (F.lower("surrogate") == F.lower("value"))
        checked = given.join(shared, ["kind", "surrogate"], "left").withColumn("clash", clash)
        if checked.where("clash").isEmpty():
            return given.select("kind", "value", "surrogate")
        again = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
        given = stored(again.withColumn("surrogate", _surrogate(key)), "surrogates")


def _written_like(found: Column, surrogates: Column) -> Column:
    """Surrogates of a mention's parts, with the mention's own title, case and punctuation."""
    kind, only = _kind(found), surrogates[0]
    numbers = F.split(F.regexp_replace(only, r"[^\d]", ""), "")
    spaced = F.array_join(F.zip_with(F.split(found, r"\d"), numbers, lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    grouped = F.when(found.contains(" "), F.trim(F.regexp_replace(only, "(.{4})", "$1 "))).otherwise(only)
    named = F.concat(F.regexp_extract(found, f"^{_TITLE}", 0), F.array_join(surrogates, " "))
    return (F.when(kind == "name", named).when(kind.isin("phone", "card", "id_number"), spaced)
            .when(kind == "iban", grouped).otherwise(only))


def with_surrogates(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the whole ``text`` with surrogates, and how many were ``replaced``.

    ``key`` is the secret that replacements follow from; the same key and set of
    values give the same ones. A null text stays null. Every row is kept, repeated
    ones too; equal texts are treated once. Other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    has_any = F.coalesce(F.col("text").rlike(DETECTED), F.lit(False))
    touched = texts.where(has_any).withColumn("digest", F.unhex(F.sha2("text", 256)))
    found = F.regexp_extract_all("text", F.lit(DETECTED), F.lit(0))
    # Names found by their title are then looked for without it in the same text.
    names = F.flatten(F.transform(F.filter("found", lambda f: f.rlike(f"^{_TITLE}")), _name_parts))
    looked = touched.select("digest", "text", found.alias("found")).withColumn("names", names).withColumn("pattern", _with_names(F.col("names")))
    again = F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("found"))
    mentions = stored(looked.select("digest", "names", "pattern", again.alias("found")).distinct()
                      .select("digest", "names", "pattern", F.posexplode("found").alias("at", "found")), "mentions")
    parts = mentions.select("digest", "pattern", "at", "found", F.posexplode(_parts(F.col("found"), F.col("names"))).alias("part", "named")).select(
        "digest", "pattern", "at", "found", "part", "named.*")
    personal = parts.where("kind <> 'number'")
    answered = personal.join(assign_surrogates(personal, key), ["kind", "value"]).unionByName(
        parts.where("kind = 'number'").withColumn("surrogate", F.col("found")))
    ordered = F.array_sort(F.collect_list(F.struct("at", "part", "found", "surrogate")))
    lists = answered.groupBy("digest").agg(ordered.alias("all"), F.max("pattern").alias("pattern"))
    mention = F.filter("all", lambda x: x["part"] == 0)
    written = F.transform(mention, lambda m: _written_like(m["found"], F.transform(
        F.filter("all", lambda x: x["at"] == m["at"]), lambda x: x["surrogate"])))
    replaced = F.size(F.filter(mention, lambda m: m["surrogate"] != m["found"]))
    lists = lists.select("digest", "pattern", written.alias("written"), replaced.alias("replaced"))
    between = F.split("text", F.coalesce("pattern", F.lit(DETECTED)))
    rebuilt = F.array_join(F.zip_with(between, "written", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = touched.join(lists, "digest").select("id", rebuilt.alias("text"), "replaced")
    result = texts.where(~has_any).withColumn("replaced", F.lit(0)).unionByName(changed)
    return result.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "replaced")


def documents_with_surrogates(spark: SparkSession, tables: str, key: str = "shopflow") -> DataFrame:
    """All stored documents with surrogates. Give your own ``key`` when the result leaves your hands."""
    return with_surrogates(read_table(spark, tables, "documents"), key)
