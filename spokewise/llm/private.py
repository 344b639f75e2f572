"""Personal data: surrogates that keep an entity's type, format and identity.

Emails, phone numbers, card and account numbers, national ids, IP addresses and names after a
title are found by one pattern; a name found so is also found without its title in the same text. Each distinct entity gets one surrogate, drawn from a keyed hash: digits stay digits,
vowels stay vowels, case, script and length stay, card numbers keep a valid check digit, and a
name keeps the title that tells its gender. Entities that differ only in format, such as a phone
number with and without spaces, share one surrogate and each keeps its own format.

Surrogates are checked over the whole corpus: one that another entity has drawn, or that is
itself an entity, is drawn again, so different people stay different. Everything is a DataFrame
expression; only distinct entities and the texts that hold any are shuffled.

Null texts stay null and count no entity. Repeated rows are changed alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.session import checkpoint_dir

#: A domain has at most 127 labels of 63 characters. Without a bound, a long one exhausts the matcher's stack.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,63}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
#: Counts as a card only with a valid check digit.
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3})|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\w)"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d)?)(?!\w)"
#: Of the United States, the United Kingdom, Spain and Italy; ids of 13 digits or more look like cards.
NATIONAL_ID = (
    r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|(?:\d|[XYZ])\d{7}-?[A-Z]"
    r"|[A-Z]{6}\d{2}[A-Z]\d{2}[A-Z]\d{3}[A-Z])(?![\w-])"
)
#: Without separators, or in pairs of digits.
PLAIN_PHONE = (
    r"(?<!\w)(?:\+\d{8,15}|0\d{9,10}|(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,2}|0\d)(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}))(?!\w)"
)
#: Large numbers in groups of three digits, and spans of years.
PLAIN_NUMBER = r"\d{1,3}(?:[ .]\d{3}){2,}(?!\d)|(?:1\d|20)\d\d[ -](?:1\d|20)\d\d(?!\d)"
PHONE = (
    rf"(?<![\w-]|\d[. ])(?!{PLAIN_NUMBER})(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]?\d{{3,4}}(?!-?\w)"
)
#: Any number of seven digits or more after a word that announces a phone's.
ANNOUNCED_PHONE = (
    r"(?=\d)(?<=\b(?:[Tt]el|[Pp]hone|[Cc]all|[Mm]obile|[Tt]elefon|[Tt]eléfono|[Tt]éléphone)[.:]{0,2} {0,2})"
    r"\d(?:[ .-]?\d){6,14}(?!\w)"
)
TITLE = r"\b(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\b\.? "
NAME = TITLE + r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"
ENTITY = "|".join((EMAIL, ADDRESS, IBAN, CARD, NATIONAL_ID, PLAIN_PHONE, ANNOUNCED_PHONE, PHONE, NAME))

_SMALL = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "ãåāăąæēėęěīįıōőøœūůűųýÿ",
    "çćčďđðģğķļľłńňñņŕřśšşșťţțþźżž",
    "аеёиоуыэюяіїє",
    "бвгґджзйклмнпрстфхцчшщўјљњћђџ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "".join(map(chr, range(0x561, 0x587))),
)
#: Each character is replaced by one of its own class.
CLASSES = (*_SMALL, *(group.replace("ı", "").upper() for group in _SMALL), "0123456789")
#: What replaces letters of no class.
OTHERS = ((r"\p{Lu}", "BCDFGHJKLMNPQRSTVWXYZ"), (r"\p{L}", "bcdfghjklmnpqrstvwxyz"))


def _kind(entity: Column) -> Column:
    number = F.regexp_replace(entity, r"\D", "")
    digits = F.length(number)
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(rf"^(?:{TITLE}|\p{{L}}+(?: \p{{L}}+)?$)"), "name")
        .when(entity.rlike(rf"^{ADDRESS}$"), "address")
        .when(entity.rlike(f"^(?:{IBAN})$"), "iban")
        .when(entity.rlike(f"^(?:{NATIONAL_ID})$"), "id")
        .when((digits >= 13) & ~entity.startswith("+"), F.when(_with_check_digit(number) == number, "card").otherwise("number"))
        .otherwise("phone")
    )


def _identity(entity: Column, kind: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (
        F.when(kind == "email", F.lower(entity))
        .when(kind == "name", F.regexp_replace(entity, f"^{TITLE}", ""))
        .when(kind == "address", entity)
        .otherwise(F.regexp_replace(entity, r"[^0-9A-Z]", ""))
    )


def _disguised(identity: Column, digest: Column) -> Column:
    """Every character replaced by one of its class, as the digest says."""

    def swap(char: Column, place: Column) -> Column:
        value = F.conv(F.substr(digest, place % 31 * 2 + 1, F.lit(3)), 16, 10).cast("int")
        swapped = char
        for pattern, group in reversed(OTHERS):
            drawn = F.substr(F.lit(group), value % len(group) + 1, F.lit(1))
            swapped = F.when(char.rlike(pattern), drawn).otherwise(swapped)
        for group in CLASSES:
            drawn = F.substr(F.lit(group), value % len(group) + 1, F.lit(1))
            swapped = F.when(F.lit(group).contains(char), drawn).otherwise(swapped)
        return swapped

    return F.array_join(F.transform(F.split(identity, ""), swap), "")


def _with_check_digit(digits: Column) -> Column:
    """A card number's digits with the last one made valid."""
    body = F.reverse(F.substr(digits, F.lit(1), F.length(digits) - 1))

    def weigh(char: Column, place: Column) -> Column:
        double = char.cast("int") * 2
        return F.when(place % 2 == 0, F.when(double > 9, double - 9).otherwise(double)).otherwise(char.cast("int"))

    total = F.aggregate(F.transform(F.split(body, ""), weigh), F.lit(0), lambda a, b: a + b)
    return F.concat(F.reverse(body), ((10 - total % 10) % 10).cast("string"))


def _with_check_number(account: Column, country: Column) -> Column:
    """An account number of this country, with the two digits that make it valid."""
    body = F.substr(account, F.lit(5))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    rest = F.aggregate(F.split(F.concat(body, country, F.lit("00")), ""), F.lit(0), add)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _draw(kind: Column, identity: Column, key: str, attempt: int) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, F.lit(str(attempt))), 256)
    octets = [(F.conv(F.substr(digest, F.lit(k), F.lit(2)), 16, 10).cast("int") % 254 + 1) for k in (1, 3, 5, 7)]
    ending = F.regexp_extract(identity, r"(\.[^.@]+)$", 1)
    user = F.substr(identity, F.lit(1), F.length(identity) - F.length(ending))
    longer = F.substr(F.translate(digest, "0123456789", "aeiouaeiou"), F.lit(1), F.lit(attempt))
    disguised = _disguised(identity, digest)
    grown = F.concat(identity, F.repeat(F.lower(F.substr(identity, F.lit(-1))), F.lit(attempt)))
    return (
        F.when(kind == "email", F.concat(F.substr(longer, F.lit(1), F.lit(attempt)), _disguised(user, digest), ending))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "card", _with_check_digit(disguised))
        .when(kind == "iban", _with_check_number(disguised, F.substr(identity, F.lit(1), F.lit(2))))
        .when(kind == "name", _disguised(grown, digest))
        .otherwise(disguised)
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, identity), different from all others and entities."""
    pending = entities.select("kind", "identity").distinct().checkpoint()
    everyone = pending.select("kind", F.col("identity").alias("surrogate"))
    done, attempt = None, 0
    while True:
        drawn = pending.withColumn("surrogate", _draw(F.col("kind"), F.col("identity"), key, attempt))
        drawn = drawn.where(~F.col("surrogate").contains(F.col("identity")))
        free = drawn.join(everyone, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        kept = free.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")).checkpoint()
        done = kept if done is None else done.unionByName(kept)
        pending = pending.join(kept, ["kind", "identity"], "left_anti").checkpoint()
        if pending.isEmpty():
            return done
        attempt += 1


def _formatted(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one occurrence."""

    def fill(char: Column, place: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(entity, F.lit(1), place + 1), r"[^0-9A-Z]", ""))
        return F.when(char.rlike(r"[0-9A-Z]"), F.substr(surrogate, before, F.lit(1))).otherwise(char)

    return (
        F.when(kind == "name", F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), surrogate))
        .when(kind.isin("card", "phone", "iban", "id"), F.array_join(F.transform(F.split(entity, ""), fill), ""))
        .otherwise(surrogate)
    )


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Rows as the struct `row`, with their `clean` text and the number of replaced entities."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    holds = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    titled = F.filter(found, lambda entity: entity.rlike(f"^{TITLE}"))
    names = F.array_distinct(F.transform(titled, lambda entity: F.regexp_replace(entity, f"^{TITLE}", "")))
    longest = F.reverse(F.array_sort(names))
    untitled = F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:"), F.array_join(longest, "|"), F.lit(r")(?!\p{L})"))
    pattern = F.when(F.size(names) > 0, untitled).otherwise(ENTITY)
    marked = rows.where(holds).select(F.monotonically_increasing_id().alias("id"), "row", "text", pattern.alias("pattern"))
    marked = marked.checkpoint()
    every = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    places = marked.select("id", F.posexplode(every).alias("place", "entity"))
    places = places.withColumn("kind", _kind(F.col("entity")))
    places = places.withColumn("identity", _identity(F.col("entity"), F.col("kind"))).checkpoint()
    # Long numbers that are no cards stay as they are.
    given = places.join(surrogates(places.where("kind != 'number'"), key), ["kind", "identity"], "left")
    shown = F.coalesce(_formatted(F.col("entity"), F.col("kind"), F.col("surrogate")), F.col("entity"))
    lists = given.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("place", shown.alias("shown")))).alias("new"),
        F.count("surrogate").alias("n_replaced"),
    )
    between = F.split("text", F.col("pattern"), -1)
    joined = F.zip_with(between, F.col("new.shown"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = marked.join(lists, "id").select(
        "row", F.array_join(joined, "").alias("clean"), "n_replaced"
    )
    untouched = rows.where(~holds).select("row", F.col("text").alias("clean"), F.lit(0).cast("long").alias("n_replaced"))
    return changed.unionByName(untouched)


def private_report(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates for the personal data in it.

    Whoever knows `key` can tell which surrogate belongs to a known entity; set one of your own.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_private(docs, key).select("row.doc_id", F.col("clean").alias("text"), "n_replaced")
