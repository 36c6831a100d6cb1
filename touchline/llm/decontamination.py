"""Documents that hold benchmark questions, also when names and numbers were changed.

A text is read twice: as lower-case words, and as a template in which numbers, units behind them
and names are typed placeholders. A value is one placeholder however many words it has: "1,200" and
"2.5" are numbers like "12", and a run of capitalised words is one name. Windows of five words of either reading are hashed
and joined with the benchmark's. A document leaks an item when it holds at least 80 % of the item's
windows; those of a template must also cover 80 % of its words, as windows made of values alone do
not count. A template match must also be consistent: wherever the item repeats a value, the document
repeats the one that took its place, or a part of that name. An item without enough usable windows,
such as a question of four words or a list of values, is looked for as a whole. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored

WINDOW = 5
COVERAGE = 0.8
# Benchmark windows up to this number (about 200 MB) are sent to every executor; more are joined by shuffle.
BROADCAST_WINDOWS = 5_000_000
# A template window with fewer words of its own would match unrelated lists of names and numbers.
OWN_WORDS = 3

UNITS = (
    "mm cm dm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes lb lbs ounce ounces "
    "ml cl l liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years percent dollar dollars euro euros cent cents degrees kmh mph w kw kwh v"
).split()
NUMBER, UNIT, NAME = "#", "%", "@"
# Joins the words of one value until the text is split.
GLUE = "_"
# What stands inside a number: a separator between digits, or a space before a group of three.
IN_NUMBER = (
    r"(?:[.,:/'’](?=\p{N})(?<=\p{N}.)|[ \u00a0\u2009\u202f](?=\p{N}{3}(?!\p{N}))(?<=(?<!\p{N})\p{N}{1,3}.))"
)
# Words that begin a question or a task; their capital does not make them names.
OPENING = (
    "What Which Who Whose Whom When Where Why How Is Are Was Were Do Does Did Can Could If The "
    "Calculate Compute Find Solve Evaluate Simplify Convert"
).split()
CAPITAL = rf"(?!(?:{'|'.join(OPENING)})(?![\p{{L}}\p{{M}}]))\p{{Lu}}"
CAPITALISED = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}\p{{M}}]){CAPITAL}[\p{{L}}\p{{M}}]*"
# What stands inside a name: white space, a hyphen or an apostrophe, and the full stop of an initial or a title.
IN_NAME = rf"({CAPITALISED})(?:(?<=(?<![\p{{L}}\p{{N}}\p{{M}}])(?:\p{{Lu}}|Mr|Mrs|Ms|Dr|Prof|St))\.\s*|\s+|[-'’])(?={CAPITAL})"


def with_readings(df: DataFrame) -> DataFrame:
    """Add ``literal`` and ``template``, the text's words in both readings, and ``values``: what stands
    at each position of the template, in lower case, with ``GLUE`` between the words of one value."""
    text = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(GLUE), F.lit(" "))
    glued = F.regexp_replace(F.regexp_replace(text, IN_NUMBER, GLUE), IN_NAME, f"$1{GLUE}")
    plain = F.trim(F.regexp_replace(glued, rf"[^\p{{L}}\p{{N}}\p{{M}}{GLUE}]+", " "))
    # The possessive "*+" repeats in a loop; a plain "*" takes stack for every word of a long list of values.
    typed = F.regexp_replace("_plain", rf"\p{{N}}+(?:{GLUE}\p{{N}}+)*+", NUMBER)
    typed = F.regexp_replace(typed, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?= |$)", UNIT)
    typed = F.regexp_replace(typed, rf"(?=\p{{Lu}}){CAPITAL}[\p{{L}}\p{{M}}]*(?:{GLUE}\p{{Lu}}[\p{{L}}\p{{M}}]*)*+", NAME)
    return df.withColumn("_plain", plain).withColumns(
        {
            "literal": F.split(F.replace(F.lower("_plain"), F.lit(GLUE), F.lit(" ")), " "),
            "template": F.split(F.lower(typed), " "),
            "values": F.split(F.lower("_plain"), " "),
        }
    ).drop("_plain")


def _readings(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep, reading, words``: a row for the literal reading (0) and one for the template (1)."""
    both = [F.struct(F.lit(i).alias("reading"), F.col(c).alias("words")) for i, c in enumerate(("literal", "template"))]
    return df.select(*keep, F.explode(F.array(*both)).alias("one")).select(*keep, "one.*")


def _windows(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep, reading, at, key`` for every window of both readings."""
    # A row for every window comes first, then its hash: Spark compiles that, but interprets functions over arrays.
    last = F.size("words") - WINDOW
    rows = _readings(df, keep).filter(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    words = [F.get("words", F.col("at") + k) for k in range(WINDOW)]
    return rows.select(*keep, "reading", "at", F.xxhash64("reading", *words).alias("key"))


def _covered(places: str) -> Column:
    """How many words the windows at these places cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + WINDOW - 1)))))


def _whole_items(items: DataFrame, windows: DataFrame) -> DataFrame:
    """``item_id, item_text, reading, item_at, key, length``: one key for all words of every item that has
    no row in ``windows`` for that reading. A template needs a word of its own and ``OWN_WORDS`` words or numbers,
    or it would match any sentence with a name in it."""
    rows = _readings(items, ["item_id", "item_text"])
    own = F.size(F.filter("words", lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    telling = (own > 0) & (F.size(F.filter("words", lambda w: ~w.isin(UNIT, NAME))) >= OWN_WORDS)
    rows = rows.filter((F.get("words", F.lit(0)) != "") & ((F.col("reading") == 0) | telling))
    rows = rows.join(windows.select("item_text", "reading").distinct(), ["item_text", "reading"], "left_anti")
    length = F.size("words")
    return rows.select("item_id", "item_text", "reading", F.lit(0).alias("item_at"), F.xxhash64("reading", length, "words").alias("key"), length.alias("length"))


def _runs(df: DataFrame, keep: list[str], lengths: list[tuple[int, int]]) -> DataFrame:
    """``keep, reading, at, key`` for every run of words of these lengths, given as (reading, length)."""

    def keys(reading: int, n: int) -> Column:
        words = ("literal", "template")[reading]
        key = lambda i: F.xxhash64(F.lit(reading), F.lit(n), F.slice(words, i + 1, F.lit(n)))
        run = lambda i: F.struct(F.lit(reading).alias("reading"), i.alias("at"), key(i).alias("key"))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0))), run)

    rows = df.select(*keep, F.concat(*[keys(*x) for x in lengths]).alias("runs"))
    return rows.select(*keep, F.explode_outer("runs").alias("run")).select(*keep, "run.*")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_id, item_id, coverage, first_word, changed`` for every benchmark item (``item_id,
    text``) that a document (``doc_id, text``) holds; ``changed`` says that only its template is there.

    ``text_id`` hashes the text and tells rows with one doc_id apart; equal rows give one row. Texts
    that are null or have no words match nothing, in either table. Other columns are not read."""
    items = with_readings(benchmark.select("item_id", "text").distinct())
    items = items.withColumn("item_text", F.xxhash64("text"))
    own = F.size(F.filter(F.slice("template", F.col("at") + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    wanted = _windows(items, ["item_id", "item_text", "template"]).filter((F.col("reading") == 0) | (own >= OWN_WORDS))
    words = F.when(F.col("reading") == 1, F.size("template")).alias("words")
    wanted = stored(wanted.select("item_id", "item_text", "reading", F.col("at").alias("item_at"), "key", words), "benchmark_windows")
    item = ["item_id", "item_text", "reading"]
    enough = wanted.groupBy(*item, "words").agg(F.collect_set("item_at").alias("places"))
    enough = enough.filter(F.col("words").isNull() | (_covered("places") >= COVERAGE * F.col("words"))).select(*item)
    wanted = wanted.join(enough, item, "left_semi")
    whole = stored(_whole_items(items, enough), "whole_items")
    lengths = sorted(map(tuple, whole.select("reading", "length").distinct().collect()))
    wanted = wanted.unionByName(whole.drop("length"), allowMissingColumns=True)
    sizes = wanted.groupBy(*item).agg(F.count(F.lit(1)).alias("windows"), F.max("words").alias("words"))
    side = wanted.drop("reading", "words")
    side = F.broadcast(side) if side.count() <= BROADCAST_WINDOWS else side

    texts = docs.select("doc_id", "text").withColumn("text_id", F.xxhash64(F.col("text").cast("string")))
    keys = _windows(with_readings(texts), ["doc_id", "text_id"])
    if lengths:
        keys = keys.unionByName(_runs(with_readings(texts), ["doc_id", "text_id"], lengths))
    found = keys.join(side, "key")
    held = (
        found.groupBy("doc_id", "text_id", "item_id", "item_text", "reading")
        .agg(F.collect_set("item_at").alias("places"), F.mode(F.col("at") - F.col("item_at"), True).alias("shift"))
        .join(sizes, ["item_id", "item_text", "reading"])
        .withColumn("coverage", F.size("places") / F.col("windows"))
        .filter(F.col("coverage") >= COVERAGE)
        .filter(F.col("words").isNull() | (_covered("places") >= COVERAGE * F.col("words")))
    )
    # Stored, so that Spark knows its size when it joins it with the documents again.
    held = stored(held.select("doc_id", "text_id", "item_id", "item_text", "reading", "coverage", "shift"), "leak_candidates")

    literal = held.filter("reading = 0").withColumn("consistent", F.lit(True))
    only = held.filter("reading = 1").join(literal, ["doc_id", "text_id", "item_id", "item_text"], "left_anti")
    again = with_readings(texts.join(only, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id", "item_id", "item_text"]))
    theirs = items.select("item_id", "item_text", F.col("values").alias("iv"), F.col("template").alias("it"))
    slots = F.filter(
        F.transform(
            F.col("it"),
            lambda t, i: F.struct(
                t.isin(NUMBER, UNIT, NAME).alias("slot"), F.get("iv", i).alias("item"), F.get("values", i + F.col("shift")).alias("doc"), t.alias("kind"),
                (F.get("template", i + F.col("shift")) == t).alias("same"),
            ),
        ),
        lambda s: s["slot"] & s["same"],
    )
    # "1,200" and "1200" are one number. A name may come back in part, or have a capitalised word before it.
    bare = lambda s, side: F.when(s["kind"] == NUMBER, F.translate(s[side], GLUE, "")).otherwise(F.concat(F.lit(GLUE), s[side], F.lit(GLUE)))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(bare(s, "item").alias("a"), bare(s, "doc").alias("b"), (s["kind"] == NAME).alias("name"))))
    agree = lambda p, q: (p["a"] != q["a"]) | (p["b"] == q["b"]) | (p["name"] & q["name"] & (p["b"].contains(q["b"]) | q["b"].contains(p["b"])))
    # The template's position, counted in words.
    before = F.split(F.array_join(F.slice("values", F.lit(1), F.greatest("shift", F.lit(0))), GLUE), GLUE)
    template = (
        again.join(theirs, ["item_id", "item_text"])
        .withColumn("slots", slots)
        .withColumn("pairs", pairs)
        .withColumn("consistent", F.forall("pairs", lambda p: F.forall("pairs", lambda q: agree(p, q))))
        .withColumn("shift", F.when(F.col("shift") > 0, F.size(before)).otherwise(0))
        .select(*literal.columns)
    )
    return literal.unionByName(template).filter("consistent").select(
        "doc_id", "text_id", "item_id", "coverage", F.greatest("shift", F.lit(0)).cast("long").alias("first_word"),
        (F.col("reading") == 1).alias("changed"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = stored(leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct(), "leaks")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"].cast("string")) == found["_text"])
    return docs.join(found, same, "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a row of the ``documents`` table holds."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return leaks(docs, benchmark)
