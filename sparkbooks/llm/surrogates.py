"""Replace personal data and secrets by keyed surrogates of the same kind and form.

Found are e-mail addresses, IP addresses, payment cards (with a valid check
digit), phone numbers, access keys, assigned passwords and tokens, and people
named with a title. Each entity is reduced to a canonical form, so that
spellings of one phone number or address get one surrogate everywhere. A
surrogate is drawn from a keyed digest: digits stay digits, vowels vowels of
the same script and case, separators stay in place, cards keep a valid check
digit, and first names are replaced by names of the same gender and script.
Later mentions of a person in the same text, without the title, follow.

Draws are checked against one another and against all entities found, and
repeated until no two entities share a surrogate and none is the surrogate of
another. Where few forms are free, surrogates grow longer. Everything is a DataFrame expression; only documents that hold
entities are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm.names import unused
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: Names the key that decides the surrogates; set a secret one where they must not be linked to their originals.
KEY_CONF = "spark.sparkbooks.surrogates.key"
DEFAULT_KEY = "sparkbooks"

#: Draws of a surrogate before it grows.
SAME_LENGTH_DRAWS = 3

#: Titles by the gender they tell.
TITLES = {"m": ("Mr", "Herr", "Señor", "Monsieur", "Господин"), "f": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")}

#: First names by gender and script.
FIRST_NAMES = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Emma", "Flora", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Игорь", "Максим", "Олег", "Павел", "Роман"),
    ("f", "cyrillic"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Марина", "Нина", "Ольга", "Полина", "Софья"),
}

#: A character is replaced by one of the same class.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ñçß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
HEX = ("0123456789abcdef",)
BASE32 = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",)

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "api[_-]?key")

#: Words start here, also straight after a letter of a script that is written without spaces.
_WORD = r"(?<![A-Za-z\d])"

#: One pattern per kind, in the order they are tried. Possessive quantifiers keep the search linear.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    # Anything straight after an equals sign counts; elsewhere a plain word may follow, so a digit is asked for. Sentence marks at the end are left out.
    "secret": rf"{_WORD}(?i:{'|'.join(_SECRET_WORDS)})(?:=[\"']?|[ \t]{{0,3}}[=:][ \t]{{0,3}}[\"']?(?=[^\s\"'\d]*+\d))[^\s\"']{{5,}}[^\s\"'.,;:!?)]",
    "access_key": rf"{_WORD}(?:AKIA|ASIA)[A-Z0-9]{{16}}(?![A-Za-z\d])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "card": r"(?<![\d+-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\d)",
    "phone": r"(?<!\d)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\d(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-])",
    "person": rf"{_WORD}(?:{_TITLE})\.? \p{{Lu}}\p{{L}}++(?:[ -]\p{{Lu}}\p{{L}}++)*+",
}

#: The characters that words of these kinds start with.
_WORD_STARTS = "".join(sorted({c for w in _SECRET_WORDS for c in (w[0], w[0].upper())} | {"A"} | {t[0] for titles in TITLES.values() for t in titles}))

#: All kinds in one pattern. The first character is asked before the kinds that can start with it: the search is then several times faster.
ANY = "|".join((
    PATTERNS["email"],
    rf"(?=[{_WORD_STARTS}]){_WORD}(?:{'|'.join(PATTERNS[k] for k in ('secret', 'access_key', 'person'))})",
    rf"(?=[\d(+])(?:{'|'.join(PATTERNS[k] for k in ('ip', 'card', 'phone'))})",
))
_SECRET_HEAD = r"^[^=:]*[=:][ \t]*[\"']?"
_PERSON_HEAD = r"^\S+ "


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number, a multiple of 10 if its check digit is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).otherwise(F.try_to_number(c, F.lit("9")).cast("int") * (i % 2 + 1)))
    return F.aggregate(places, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))


def _kind(entity: Column) -> Column:
    whole = [F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()]
    return F.coalesce(*whole)


def _canonical(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity share."""
    gender = F.when(entity.rlike(rf"^(?:{'|'.join(TITLES['m'])})\b"), "m").otherwise("f")
    return (
        F.when(kind == "email", F.lower(entity))
        .when(kind == "secret", F.regexp_replace(entity, _SECRET_HEAD, ""))
        .when(kind.isin("card", "phone"), F.regexp_replace(entity, r"\D", ""))
        .when(kind == "person", F.concat(gender, F.lit(" "), F.regexp_replace(entity, _PERSON_HEAD, "")))
        .otherwise(entity)
    )


def _pick(choices: str, draw: Column) -> Column:
    return F.substring(F.lit(choices), (F.pmod(draw, F.lit(len(choices))) + 1).cast("int"), F.lit(1))


def _scrambled(text: Column, seed: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """Each character replaced by one of its class, drawn from the seed and its place."""

    def other(c: Column, i: Column) -> Column:
        draw, out = F.xxhash64(seed, i), c
        for letters in reversed(classes):
            out = F.when((c != "") & (F.instr(F.lit(letters), c) > 0), _pick(letters, draw)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _drawn(key: str) -> Column:
    """The surrogate of (kind, canonical) in its attempt, in canonical form."""
    kind, text = F.col("kind"), F.col("canonical")
    seeded = lambda part: F.sha2(F.concat_ws("\x1f", F.lit(key), kind, part, F.col("attempt").cast("string")), 256)
    seed = seeded(text)
    def more(letter: str, classes: tuple[str, ...] = CLASSES) -> Column:
        """Further characters, one more in each draw, once those of the same length seem to be taken."""
        extra = F.repeat(F.lit(letter), F.greatest(F.col("attempt") - SAME_LENGTH_DRAWS, F.lit(0)))
        return _scrambled(extra, seed, classes)

    local, domain = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
    host = F.regexp_replace(domain, r"\.?[^.]+\.[^.]+$", "")
    ending = F.when(domain.rlike(r"\.(?:com|org|net)$"), F.substring_index(domain, ".", -1)).otherwise("com")
    email = F.concat(_scrambled(local, seed), more("a"), F.lit("@"), F.when(host != "", F.concat(_scrambled(host, seed), F.lit("."))).otherwise(""), F.lit("example."), ending)
    octets = F.array_join(F.transform(F.split(text, r"\."), lambda _, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), ".")
    kept = lambda n: F.concat(F.substring(text, 1, n), _scrambled(F.substr(text, F.lit(n + 1)), seed))
    body = F.expr("substring(canonical, 1, length(canonical) - 1)")
    body = F.concat(F.substring(body, 1, 1), _scrambled(F.substr(body, F.lit(2)), seed))
    card = F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    names = F.split(F.substr(text, F.lit(3)), " ")

    def first_name(name: Column) -> Column:
        out = _scrambled(name, seeded(name))
        for (gender, script), choices in FIRST_NAMES.items():
            own = text.startswith(gender + " ") & name.rlike(rf"^\p{{Is{script.capitalize()}}}")
            out = F.when(own, F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64(seeded(name)), F.lit(len(choices))) + 1).cast("int"))).otherwise(out)
        return out

    person = F.array_join(F.transform(names, lambda n, i: F.when((i == 0) & (F.size(names) > 1), first_name(n)).otherwise(_scrambled(n, seeded(n)))), " ")
    person = F.concat(F.substring(text, 1, 2), person, more("a"))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", octets)
        .when(kind == "card", card)
        .when(kind == "phone", F.concat(kept(1), more("0")))
        .when(kind == "access_key", F.concat(F.substring(text, 1, 4), _scrambled(F.substr(text, F.lit(5)), seed, BASE32)))
        .when(kind == "person", person)
        .when(text.rlike("^[0-9]+$"), F.concat(_scrambled(text, seed), more("0")))
        .when(text.rlike("^[0-9a-f]+$"), F.concat(_scrambled(text, seed, HEX), more("0", HEX)))
        .otherwise(F.concat(_scrambled(text, seed), more("a")))
    )


def _spelled(kind: Column, entity: Column, surrogate: Column) -> Column:
    """A surrogate in the form of one spelling: its prefix, separators and case."""
    digits = F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(c.rlike(r"^\d$"), F.struct(F.concat(s["out"], F.substring(surrogate, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))).otherwise(
            F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))
        ),
        lambda s: F.concat(s["out"], F.substr(surrogate, s["at"])),
    )
    return (
        F.when(kind.isin("card", "phone"), digits)
        .when(kind == "secret", F.concat(F.regexp_extract(entity, _SECRET_HEAD, 0), surrogate))
        .when(kind == "person", F.concat(F.regexp_extract(entity, _PERSON_HEAD, 0), F.substr(surrogate, F.lit(3))))
        .when((kind == "email") & (entity == F.upper(entity)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def draw_surrogates(spark: SparkSession, entities: DataFrame, key: str, folder: str) -> DataFrame:
    """A surrogate for each distinct (kind, canonical): no two the same, none equal to an entity found."""
    drawn = entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _drawn(key))
    found = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    step = 0
    while True:
        drawn = write_and_read(spark, drawn, f"{folder}/drawn{step}")
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).alias("owner"))
        mine = F.col("owner.canonical") == F.col("canonical")
        free = drawn.join(owners, ["kind", "surrogate"]).join(found, ["kind", "surrogate"], "left").withColumn("free", mine & F.col("real").isNull())
        free = write_and_read(spark, free.select("kind", "canonical", "attempt", "surrogate", "free"), f"{folder}/checked{step}")
        if free.where("not free").isEmpty():
            return free.select("kind", "canonical", "surrogate")
        step += 1
        redrawn = free.where("not free").withColumn("attempt", F.lit(step)).withColumn("surrogate", _drawn(key))
        drawn = free.where("free").unionByName(redrawn).drop("free")


def surrogate_key(spark: SparkSession) -> str:
    """The key set as ``KEY_CONF`` for the session, or the public default."""
    return spark.conf.get(KEY_CONF, DEFAULT_KEY)


def _mentions(rows: DataFrame) -> DataFrame:
    """Per text, the surrogate of each name of the persons found in it, and a pattern that finds these names."""
    names, new = (F.split(F.substr(c, F.lit(3)), " ") for c in ("canonical", "surrogate"))
    words = rows.where("kind = 'person'").select("text_key", F.explode(F.arrays_zip(names.alias("name"), new.alias("new"))).alias("w"))
    words = words.groupBy("text_key", "w.name").agg(F.min("w.new").alias("new"))
    by_text = words.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("name", "new"))).alias("names"))
    either = F.array_join(F.array_sort(F.map_keys("names")), "|")
    return by_text.withColumn("pattern", F.concat(F.lit(r"(?<!\p{L})(?:"), either, F.lit(r")(?!\p{L})")))


def _renamed(text: Column, names: Column, pattern: Column) -> Column:
    """A stretch of text with the names of known persons replaced."""
    new = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda name: F.element_at(names, name))
    put = F.zip_with(F.split(text, pattern, -1), F.array_append(new, F.lit("")), lambda gap, name: F.concat(gap, name))
    return F.when(pattern.isNull(), text).otherwise(F.array_join(put, ""))


def replace_entities(docs: DataFrame, key: str, entities: str | None = None) -> DataFrame:
    """The documents with every entity in ``text`` replaced; other columns and texts without entities are as they were.

    ``key`` decides the surrogates: the same key gives the same ones in every
    run over the same documents. With ``entities`` a column of that name is
    added, an array of (kind, surrogate) in the order of the text; later
    mentions of a person without a title are replaced but not listed. Null
    texts stay null, repeated rows are all returned.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "surrogates")
    has = F.col("text").rlike(ANY)
    rows = docs.where(has).select(F.md5("text").alias("text_key"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("entity"))
    kind = _kind(F.col("entity"))
    rows = rows.distinct().withColumn("kind", kind).withColumn("canonical", _canonical(F.col("kind"), F.col("entity")))
    rows = rows.where((F.col("kind") != "card") | (luhn_sum(F.when(F.col("kind") == "card", F.col("canonical")).otherwise("0")) % 10 == 0))
    rows = write_and_read(spark, rows, f"{folder}/entities")
    drawn = draw_surrogates(spark, rows.select("kind", "canonical").distinct(), key, folder)
    known = rows.join(drawn, ["kind", "canonical"])
    pair = F.struct("entity", F.struct("kind", _spelled(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("surrogate")))
    by_text = known.groupBy("text_key").agg(F.map_from_entries(F.collect_list(pair)).alias("surrogates"))
    by_text = by_text.join(_mentions(known), "text_key", "left")
    own = dict(zip(by_text.columns, unused(docs, *by_text.columns), strict=True))
    by_text = write_and_read(spark, by_text, f"{folder}/texts").withColumnsRenamed(own)
    surrogates, names, pattern = (F.col(own[c]) for c in ("surrogates", "names", "pattern"))

    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    held = docs.where(has).join(by_text, F.md5("text") == F.col(own["text_key"]), "left")
    put = F.transform(found, lambda e: F.coalesce(F.try_element_at(surrogates, e)["surrogate"], e))
    gaps = F.transform(F.split("text", ANY, -1), lambda gap: _renamed(gap, names, pattern))
    text = F.array_join(F.zip_with(gaps, F.array_append(put, F.lit("")), lambda gap, new: F.concat(gap, new)), "")
    told = F.filter(F.transform(found, lambda e: F.try_element_at(surrogates, e)), lambda x: x.isNotNull())
    rest = docs.where(~F.coalesce(has, F.lit(False)))
    if entities:
        held = held.withColumn("text", F.struct(text.alias("text"), told.alias("told")))
        held = held.withColumn(entities, F.col("text.told")).withColumn("text", F.col("text.text"))
        rest = rest.withColumn(entities, F.array().cast("array<struct<kind:string,surrogate:string>>"))
    else:
        held = held.withColumn("text", text)
    return held.drop(*own.values()).unionByName(rest)


def document_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document under ``root`` with its entities replaced, and what was put in."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_entities(docs, key or surrogate_key(spark), "entities")
