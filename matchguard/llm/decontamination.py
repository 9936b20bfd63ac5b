"""Benchmark questions in documents, also with other numbers, names or units.

Both sides are brought to templates, word by word: a number becomes ``#``, a known unit
after a number ``~``, a capitalised word ``@``, all else lower case.  Benchmark templates are
also searched with the names, or the first words of sentences, in lower case, for documents
that write them so.
Every ``WIDTH``-word window of a benchmark template is joined with every window of the
documents, which finds any shared run of ``WIDTH`` words.  Each hit aligns an item with a
place in a document.  There the two are compared word by word.  What agrees at places close
to each other is added up, as a word more or less shifts the rest of a question.  Names
must map one to one: a name that the question repeats must be repeated in the document as
well.  Numbers and units may change freely, and where nearly all words are copied as they
are, names may too.  The first word of a sentence may be a name or not: changed, it agrees
only if it maps one to one, and never rules out a place.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.llm import frames

WIDTH = 5
#: Share of an item's words that must agree at one place; of items with fewer words than ``PARTLY``, all.
COVERAGE, PARTLY = 0.6, 8
#: Share of an item's words that, copied unchanged, make a copy whatever happened to its names.
VERBATIM = 0.8
UNITS = ("mm cm dm m km in ft yd mi g kg mg t lb oz l ml cl s sec min h hr hours hour minutes minute seconds days day"
         " weeks week months month years year % $ € £ usd eur dollars euros cents mph kmh w kw v a hz k c f")

_SPACE = "[ \\t-\\r]+"
_NAME = "\\p{Lu}\\p{Ll}[\\p{L}\\-']*"
#: Capitalised words: all, and those within a sentence.
_ANY, _WITHIN = f"(?<![^ \\t-\\r(\\[\"“„«]){_NAME}", f"(?<=[\\p{{L}}#~@,;][ \\t-\\r]){_NAME}"
_UNIT = "|".join(sorted((u if u.isalpha() else f"\\{u}" if u in "$" else u for u in UNITS.split()), key=len, reverse=True))


def _words(text: Column) -> Column:
    return F.split(F.regexp_replace(text, f"^{_SPACE}|{_SPACE}$", ""), _SPACE)


def _template(text: Column, names: str | None = _ANY) -> Column:
    """The words of a text as templates, ``names`` being replaced; as many as its plain words."""
    text = F.regexp_replace(text, "[0-9]+(?:[.,:/][0-9]+)*", "#")
    text = F.regexp_replace(text, f"(#{_SPACE}|#)(?:(?i){_UNIT})(?![\\p{{L}}0-9])", "$1~")
    return _words(F.lower(F.regexp_replace(text, names, "@") if names else text))


def _windows(df: DataFrame, *keys: str, telling: bool = False) -> DataFrame:
    """The keys with position and hash of every window of ``template``; fewer words are one window.

    Only windows with a letter are ``telling``: placeholders alone match every list of numbers.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("template") - WIDTH, F.lit(0)))
    window = F.slice("template", F.col("at") + 1, WIDTH)
    # Hashed after the explode, where Spark compiles it; within a lambda it would be interpreted.
    rows = df.select(*keys, "template", F.explode(starts).alias("at"))
    return (rows.where(F.array_join(window, " ").rlike("\\p{L}")) if telling else rows).select(*keys, "at", F.xxhash64(window).alias("window"))


def _enough() -> Column:
    return F.when(F.col("n_words") < PARTLY, F.col("n_words")).otherwise(COVERAGE * F.col("n_words"))


def _count(flags: Column) -> Column:
    return F.size(F.filter(flags, lambda x: x))


def _one_to_one(pairs: str) -> Column:
    return ((F.size(F.array_distinct(F.col(f"{pairs}.doc"))) == F.size(pairs))
            & (F.size(F.array_distinct(F.col(f"{pairs}.item"))) == F.size(pairs)))


def _together(placed: DataFrame) -> DataFrame:
    """The words of an item that agree at one shift or at several close ones, one row each.

    As many words may be added or missing as ``COVERAGE`` lets differ.  Stretches of twice
    that many shifts, each overlapping the next by half, hold any such shifts together.  A
    word that agrees at several shifts is taken from the longest run of agreeing words.
    Shifts that suffice alone are a place of their own too.
    """
    enough = _enough()
    part = F.floor(F.col("shift") / F.greatest(F.lit(1), F.floor(F.col("n_words") - enough)))
    place = lambda alone, at: F.struct(F.lit(alone).alias("alone"), at.cast("long").alias("at"))
    places = F.array(F.when(F.size("aligned") >= enough, place(True, F.col("shift"))), place(False, part), place(False, part - 1))
    group = ["doc_id", "text_id", "item", "place"]
    words = (placed.withColumn("place", F.explode(places)).where("place is not null")
             .withColumn("all", F.sum(F.size("aligned")).over(Window.partitionBy(*group))).where(F.col("all") >= enough)
             .select(*group, "item_id", "n_words", "shift", F.inline("aligned")))
    run = F.col("at") - F.row_number().over(Window.partitionBy(*group, "shift").orderBy("at"))
    return (words.withColumn("run", run).withColumn("run", F.count("*").over(Window.partitionBy(*group, "shift", "run")))
            .groupBy(*group, "item_id", "n_words", "at").agg(F.max(F.struct("run", "shift", "same", "name", "sure", "slot")).alias("word"))
            .select(*group, "item_id", "n_words", "word.same", "word.name", "word.sure", "word.slot"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id, text_id
    (xxhash64 of the text), item_id, n_words of the item, n_matched of them in the best
    place, and changed_slots, the slot values that differ there.  Null and empty texts hold
    nothing.  Items of fewer than ``WIDTH`` words are too few to tell from chance and are found
    only where they are a whole text.  Items without any letter, such as lists of numbers,
    are not searched, as any other list would be a copy with new numbers.  Rows that
    repeat give one pair.
    """
    items = frames.small(benchmark.where("text is not null").select("item_id", "text").distinct()
                         .select("item_id", F.xxhash64("item_id", "text").alias("item"), _words(F.col("text")).alias("item_words"),
                                 _template(F.col("text")).alias("item_template"), _template(F.col("text"), _WITHIN).alias("item_within"),
                                 _template(F.col("text"), None).alias("item_plain"))
                         .where(F.array_join("item_words", " ").rlike("\\p{L}")), ("item_words", "item_template", "item_within", "item_plain"))
    written = items.select("item", F.size("item_words").alias("n"), F.explode(F.array("item_template", "item_within", "item_plain")).alias("template"))
    wanted = frames.small(_windows(written, "item", "n", telling=True)
                          .withColumnRenamed("at", "item_at").distinct())
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    # The template is a column of its own, so that it is made once for all windows of a text.
    hits = (_windows(texts.select("doc_id", "text_id", _template(F.col("text")).alias("template")), "doc_id", "text_id")
            .join(wanted, "window")
            .groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("item", "n", (F.col("at") - F.col("item_at")).alias("shift"))).alias("places"))
            .withColumnsRenamed({"doc_id": "hit_doc", "text_id": "hit_text"}))
    hits = frames.small(hits, ("places",))
    # Where item and document overlap, from the first word that both have.  Each place takes only
    # this stretch of the text along.
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    stretch = lambda c, p: F.slice(c, F.greatest(p["shift"], F.lit(0)) + 1, p["n"] - F.greatest(-p["shift"], F.lit(0))).alias(c)
    stretches = F.transform("places", lambda p: F.struct(p["item"].alias("item"), p["shift"].alias("shift"), *(
        stretch(c, p) for c in ("words", "template", "within"))))
    cut_item = lambda c: F.slice(c, skipped + 1, F.greatest(F.size("item_words") - skipped, F.lit(0)))
    value = lambda w: F.regexp_replace(F.lower(w), "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$", "")
    same = lambda x: F.lower(x["word"]) == F.lower(x["item_word"])
    placed = (texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_id") == F.col("hit_text")))
              .dropDuplicates(["doc_id", "text_id"])
              .select("doc_id", "text_id", "places", _words(F.col("text")).alias("words"), _template(F.col("text")).alias("template"),
                      _template(F.col("text"), _WITHIN).alias("within"))
              .select("doc_id", "text_id", F.inline(stretches))
              .join(items, "item")
              .select("doc_id", "text_id", "item_id", "item", "shift", F.size("item_words").cast("long").alias("n_words"), skipped.alias("skipped"),
                      F.arrays_zip(F.col("words").alias("word"), F.col("template"), F.col("within"),
                                   cut_item(F.col("item_words")).alias("item_word"), cut_item(F.col("item_template")).alias("item_template"),
                                   cut_item(F.col("item_within")).alias("item_within")).alias("aligned"))
              .withColumn("aligned", F.filter(F.transform("aligned", lambda x, i: F.when(
                  (x["template"] == x["item_template"]) | same(x), F.struct(
                      (i + F.col("skipped")).alias("at"), same(x).alias("same"),
                      (x["template"].contains("@") & x["item_template"].contains("@")).alias("name"),
                      (x["within"].contains("@") & x["item_within"].contains("@")).alias("sure"),
                      F.when(x["item_template"].rlike("[#~@]"), F.struct(value(x["word"]).alias("doc"), value(x["item_word"]).alias("item"))).alias("slot")))),
                  lambda x: x.isNotNull())))
    # First words of sentences that were changed, but not one to one, do not agree.
    astray = F.filter("starts", lambda x: F.exists("names", lambda y: (x["doc"] == y["doc"]) != (x["item"] == y["item"])))
    return (_together(placed)
            .groupBy("doc_id", "text_id", "item_id", "item", "n_words", "place")
            .agg(F.count("*").alias("n_matched"), F.count_if("same").alias("n_same"), F.collect_set("slot").alias("slots"),
                 F.collect_set(F.when(F.col("name"), F.col("slot"))).alias("names"),
                 F.collect_set(F.when(F.col("sure"), F.col("slot"))).alias("sure"),
                 F.collect_list(F.when(F.col("name") & ~F.col("sure") & ~F.col("same"), F.col("slot"))).alias("starts"))
            .withColumn("astray", astray).withColumn("n_matched", F.col("n_matched") - F.size("astray"))
            .withColumn("slots", F.array_except("slots", "astray"))
            .where(F.col("n_matched") >= _enough())
            .where(_one_to_one("sure") | (F.col("n_same") >= VERBATIM * F.col("n_words")))
            .withColumn("changed", _count(F.transform("slots", lambda x: x["doc"] != x["item"])).cast("long"))
            .groupBy("doc_id", "text_id", "item_id")
            .agg(F.max(F.struct("n_matched", -F.col("changed"), "n_words")).alias("best"))
            .select("doc_id", "text_id", "item_id", "best.n_words", "best.n_matched", (-F.col("best.col2")).alias("changed_slots")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; null and empty texts stay."""
    found = frames.small(contaminated(docs, benchmark)
                         .select(F.col("doc_id").alias("leak_doc"), F.col("text_id").alias("leak_text")).distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leak_doc"])
                     & (F.xxhash64(docs["text"]) == found["leak_text"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item in it, over all documents."""
    return contaminated(frames.table(spark, data_dir, "documents"),
                        frames.table(spark, data_dir, "benchmark")).drop("text_id")
