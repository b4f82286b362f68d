"""Replace personal data by invented data of the same kind and format.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a
form of address are found by pattern; the words of such a name are then also
replaced wherever else the document has them.  A secret key decides each one's
replacement, so the same person or number gets the same replacement in every
document, and nobody without the key can undo it.  Replacements keep digits'
places, separators, upper case, gender and script.  Two different originals
never share one, and none equals an original of the corpus.  Where invented
data of the same length runs out, it gets longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.tables import salted_left_join, save, text_key, text_of, without

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"
PHONE = r"(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
# forms of address, female then male
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]
MALE = ["Mr", "Herr", "Monsieur", "Señor", "Господин"]
# without the ending of "Smith's" or a closing quote
NAME_WORD = r"\p{Lu}(?:\p{L}|-(?=\p{L})|'(?=\p{L})(?!(?:s|d|ll)(?!\p{L}))){1,40}"
NAME = r"(?<!\p{L})(?:" + "|".join(FEMALE + MALE) + rf")\.?(?: {NAME_WORD}){{1,3}}"
ANY = "|".join([EMAIL, IP, CARD, PHONE, NAME])

LATIN = "ba den ka lor mi nes or pel ra sto ti ven wil zan".split()
CYRILLIC = "ба вен го дар ка лов ми нес ор пет ра сто ти зан".split()


def _kind(mention: Column) -> Column:
    whole = [("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE)]
    found = F.when(F.lit(False), "")
    for name, pattern in whole:
        found = found.when(mention.rlike(f"^(?:{pattern})$"), name)
    return found.otherwise("name")


def _identity(kind: Column, mention: Column) -> Column:
    """What two mentions of the same thing have in common, whatever their format."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind == "card", digits)
        .otherwise(F.lower(mention))
    )


def _drawn(secret: Column, place: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(secret, place), F.lit(size)).cast("int")


def _letters_and_digits(text: Column, secret: Column) -> Column:
    """Every ASCII letter or digit replaced by another of its class."""

    def other(char: Column, place: Column) -> Column:
        def pick(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), _drawn(secret, place, len(alphabet)) + 1, F.lit(1))

        return (
            F.when(char.rlike("[0-9]"), pick("0123456789"))
            .when(char.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
            .when(char.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _digits(mention: Column, secret: Column, keep_from_right: Column) -> Column:
    """Digits replaced by place counted from the right, so formats of one number agree; digits beyond `keep_from_right` stay."""

    def other(char: Column, i: Column) -> Column:
        right = F.length(F.regexp_replace(F.substring(mention, i + 1, F.length(mention)), r"\D", ""))
        return F.when(char.rlike("[0-9]") & (right <= keep_from_right), _drawn(secret, right, 10).cast("string")).otherwise(char)

    return F.array_join(F.transform(F.split(mention, ""), other), "")


def _with_check_digit(number: Column) -> Column:
    """The last digit changed so that the number passes the Luhn test of card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))

    def weighted(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * 2
        return F.when(i == 0, 0).when(i % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(d.cast("int"))

    total = F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b)
    return F.concat(F.left(number, F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _invented_word(word: Column, secret: Column, attempt: Column) -> Column:
    """A lower-case name word in the script of `word`, one syllable longer with every attempt."""

    def spelled(parts: list[str]) -> Column:
        table = F.array(*map(F.lit, parts))
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda n: F.get(table, _drawn(secret, n, len(parts)))), "")

    return F.when(word.rlike(r"\p{IsCyrillic}"), spelled(CYRILLIC)).otherwise(spelled(LATIN))


def _name_words(mention: Column) -> Column:
    """The different name words after the form of address, in lower case."""
    return F.array_distinct(F.split(F.lower(F.regexp_replace(mention, "^[^ ]+ ", "")), "[ -]"))


def _person(mention: Column, invented: Column) -> Column:
    """Form of address kept; every name word replaced by its word in the map `invented`, given names ending by gender."""
    words = F.split(mention, " ")
    female = mention.rlike("^(?:" + "|".join(FEMALE) + r")\b")

    def other(word: Column, i: Column) -> Column:
        def made(part: Column) -> Column:
            cyrillic = part.rlike(r"\p{IsCyrillic}")
            ending = F.when(female, F.when(cyrillic, "на").otherwise("na")).otherwise(F.when(cyrillic, "н").otherwise("n"))
            new = F.concat(invented[F.lower(part)], F.when(i < F.size(words) - 1, ending).otherwise(""))
            return F.when((F.upper(part) == part) & (F.length(part) > 1), F.upper(new)).when(F.lower(part) == part, new).otherwise(F.initcap(new))

        return F.when(i == 0, word).otherwise(F.array_join(F.transform(F.split(word, "-"), made), "-"))

    return F.array_join(F.transform(words, other), " ")


def _surrogate(key: str) -> Column:
    kind, mention, attempt = F.col("kind"), F.col("mention"), F.col("attempt")
    secret = F.sha2(F.concat(F.lit(key), kind, F.col("identity"), attempt.cast("string")), 256)
    # numbers keep their length as long as a few more draws can find a free one
    more = F.greatest(attempt - 4, F.lit(0))
    longer = F.concat(mention, F.repeat(F.lit("0"), more))
    octets = F.transform(F.sequence(F.lit(0), more + 3), lambda n: F.when(n == 0, _drawn(secret, n, 223) + 1).otherwise(_drawn(secret, n, 256)))
    mailbox = F.concat(F.regexp_extract(F.lower(mention), "^[^@]+", 0), F.repeat(F.lit("x"), attempt), F.regexp_extract(F.lower(mention), "@[^.]+", 0))
    return (
        F.when(kind == "phone", _digits(longer, secret, 9 + more))
        .when(kind == "card", _with_check_digit(_digits(longer, secret, F.lit(99) + more)))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "email", F.concat(_letters_and_digits(mailbox, secret), F.lit(".example.org")))
        .otherwise(_invented_word(mention, secret, attempt))
    )


def surrogate_table(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`mention`, `kind`, `surrogate` for every different mention in the corpus.

    Names are replaced word by word, so people who share a surname still do.
    A replacement that equals another one, or an original, is drawn again
    from a larger choice until none does.
    """
    mentions = docs.select(F.explode(F.regexp_extract_all(text_of(text), F.lit(f"({ANY})"), F.lit(0))).alias("mention")).distinct()
    mentions = save(mentions.withColumn("kind", _kind(F.col("mention"))), "pii-mentions")
    people = mentions.where("kind = 'name'").select("mention", "kind", F.explode(_name_words(F.col("mention"))).alias("word"))
    known = mentions.where("kind <> 'name'").unionByName(people.select(F.col("word").alias("mention"), "kind").distinct())
    known = save(known.withColumns({"identity": _identity(F.col("kind"), F.col("mention")), "attempt": F.lit(0)}), "pii-parts")
    originals = known.select("kind", F.col("identity").alias("new_identity"))
    # an invented given name has an ending, with which it must not equal an original either
    bare = originals.where("kind = 'name'").withColumn("new_identity", F.regexp_replace("new_identity", "(?:na?|на?)$", ""))
    originals = originals.unionByName(bare).distinct().withColumn("taken", F.lit(True))
    while True:
        drawn = known.withColumn("surrogate", _surrogate(key))
        drawn = drawn.withColumn("new_identity", _identity(F.col("kind"), F.col("surrogate")))
        # one row per identity: who else drew the same, and is it an original?
        owners = drawn.groupBy("kind", "new_identity", "identity").agg(F.min("attempt").alias("attempt"))
        first = Window.partitionBy("kind", "new_identity").orderBy("attempt", "identity")
        refused = (
            owners.withColumn("place", F.row_number().over(first))
            .join(originals, ["kind", "new_identity"], "left")
            .where("place > 1 or taken")
            .select("kind", "identity", F.lit(1).alias("again"))
            .distinct()
        )
        drawn = save(drawn.join(refused, ["kind", "identity"], "left"), "pii-surrogates")
        if drawn.where("again = 1").isEmpty():
            break
        known = drawn.select("mention", "kind", "identity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
    invented = drawn.where("kind = 'name'").select(F.col("mention").alias("word"), "surrogate")
    named = (
        salted_left_join(people, invented, "word", F.col("mention"))
        .groupBy("mention", "kind")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "surrogate"))).alias("invented"))
        .select("mention", "kind", _person(F.col("mention"), F.col("invented")).alias("surrogate"))
    )
    return drawn.where("kind <> 'name'").select("mention", "kind", "surrogate").unionByName(named)


def _with_name_words(mention: Column, surrogate: Column) -> Column:
    """The pair itself and, for a name, also each of its words with the invented one, in lower case."""
    words = F.arrays_zip(F.split(F.lower(mention), "[ -]").alias("mention"), F.split(F.lower(surrogate), "[ -]").alias("surrogate"))
    parts = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda w: F.struct(w["mention"].alias("mention"), w["surrogate"].alias("surrogate"), F.lit(True).alias("is_word")),
    )
    whole = F.array(F.struct(mention.alias("mention"), surrogate.alias("surrogate"), F.lit(False).alias("is_word")))
    return F.when(F.col("kind") == "name", F.concat(whole, parts)).otherwise(whole)


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data replaced in `text`, plus `num_replaced`.

    Texts without personal data, null ones included, stay as they are.
    Repeated rows and null ids are fine.
    """
    docs = without(docs, "num_replaced", "_key", "_changes", "_words")
    table = surrogate_table(docs, key, text)
    touched = docs.where(text_of(text).rlike(ANY)).withColumn("_key", F.concat_ws("/", F.col(doc_id), text_key(text)))
    mentions = F.regexp_extract_all(F.col(text), F.lit(f"({ANY})"), F.lit(0))
    wanted = touched.select("_key", F.explode(F.array_distinct(mentions)).alias("mention")).distinct()
    changes = (
        salted_left_join(wanted, table, "mention", F.col("_key"))
        .select("_key", F.inline(_with_name_words(F.col("mention"), F.col("surrogate"))))
        .repartition("_key")
        # a word that is a given name in one place and a surname in another keeps the longer form
        .groupBy("_key", "mention")
        .agg(F.max("surrogate").alias("surrogate"), F.max("is_word").alias("is_word"))
        .groupBy("_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("mention", "surrogate"))).alias("_changes"),
            F.array_join(F.collect_list(F.when(F.col("is_word"), F.col("mention"))), "|").alias("_words"),
        )
    )
    # name words hold nothing but letters and apostrophes
    word = F.concat(F.lit(r"|(?<!\p{L})(?=\p{Lu})(?iu:"), F.col("_words"), F.lit(r")(?!\p{L})"))
    pattern = F.concat(F.lit(ANY), F.when(F.col("_words") == "", "").otherwise(word))
    found = F.regexp_extract_all(F.col(text), F.concat(F.lit("("), pattern, F.lit(")")), F.lit(0))

    def changed_to(mention: Column) -> Column:
        again = F.col("_changes")[F.lower(mention)]
        cased = F.when((F.upper(mention) == mention) & (F.length(mention) > 1), F.upper(again)).otherwise(F.initcap(again))
        return F.coalesce(F.col("_changes")[mention], cased, F.lit(""))

    between = F.split(F.col(text), pattern, -1)
    replaced = F.zip_with(between, found, lambda plain, m: F.concat(plain, changed_to(m)))
    changed = touched.join(changes, "_key").withColumns({"num_replaced": F.size(found), text: F.array_join(replaced, "")})
    untouched = docs.where(~text_of(text).rlike(ANY)).withColumn("num_replaced", F.lit(0))
    return changed.select(*docs.columns, "num_replaced").unionByName(untouched)
