"""Documents that contain benchmark questions, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a template window.
WINDOW = 8
#: Windows of which fewer words than this are literal say too little to match on.
LEAST_LITERAL = 4
#: Matches belong to one occurrence of an item if words were put in or left out up to half as many as this.
SHIFT = 8
#: Documents' windows are first looked up in a bitmap of so many bits, set by the benchmark's windows.
BITMAP_BITS = 1 << 20

#: Units that become a slot after a number.
UNITS = (
    "km mi mile miles m meter meters metre metres cm mm ft feet inch inches kg g gram grams mg lb lbs pound pounds "
    "oz ton tons l liter liters litre litres ml h hour hours min minute minutes s sec second seconds day days week "
    "weeks month months year years mph kmh dollar dollars cent cents euro euros percent degrees"
)


def template_words(text: Column) -> Column:
    """Words of a text in lower case; slots begin with a character below ':'.

    A number is a slot by its first digit.  A capitalised word within a sentence is taken for a name and
    marked by \\x01; a unit after a number by \\x02.
    """
    whole = F.regexp_replace(text, r"(?<=\p{N})[.,:/](?=\p{N})", "_")
    measured = F.regexp_replace(whole, rf"(?<=\p{{N}}) ?({UNITS.replace(' ', '|')})(?![\p{{L}}\p{{N}}])", " \x02$1")
    named = F.regexp_replace(measured, r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", "\x01")
    return F.filter(F.split(F.lower(named), r"[^\p{L}\p{M}\p{N}_\x01\x02]+"), lambda word: word != "")


def _is_slot(word: Column) -> Column:
    return word < ":"


def _template(word: Column) -> Column:
    """The word itself, or for a slot what kind it is of."""
    return F.when(_is_slot(word), F.when(word < "\x03", F.substring(word, 1, 1)).otherwise("0")).otherwise(word)


def _window_hash(codes: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(codes, at + i) for i in range(WINDOW)])


def _coded(rows: DataFrame) -> DataFrame:
    """The rows with `words`, a hash of each word's template in `codes`, and the windows' positions in `at`."""
    words = rows.withColumn("words", template_words(F.col("text")))
    coded = words.withColumn("codes", F.transform("words", lambda word: F.xxhash64(_template(word))))
    return coded.where(F.size("codes") >= WINDOW).withColumn("at", F.sequence(F.lit(0), F.size("codes") - WINDOW))


def _windows(coded: DataFrame, key: str, words: str) -> DataFrame:
    """(key, at, window, words): a row for each position in `at`, with the window's words."""
    each = coded.select(key, "words", "codes", F.explode_outer("at").alias("at")).where("at is not null")
    own = F.array(*[F.get("words", F.col("at") + i) for i in range(WINDOW)])
    return each.select(key, "at", _window_hash(F.col("codes"), F.col("at")).alias("window"), own.alias(words))


def _bitmap(windows: DataFrame) -> Column:
    """One array of 64-bit words with a bit set for each window; its size does not depend on the windows."""
    bit = F.pmod("window", F.lit(BITMAP_BITS))
    set_bits = windows.select(bit.alias("bit")).distinct()
    words = set_bits.groupBy(F.floor(F.col("bit") / 64).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    every = windows.sparkSession.range(BITMAP_BITS // 64).join(words, "id", "left")
    packed = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(packed.getField("bits").alias("bitmap")).scalar()


def _occurrences(offset: Column) -> Column:
    """The groups of matches that a match is in, by how far the item is from its place in the document.

    They are: the same offset, two overlapping ranges of offsets, and the whole document.
    """
    half = SHIFT // 2
    groups = [offset, F.floor(offset / SHIFT), F.floor((offset + half) / SHIFT), F.lit(0)]
    return F.array(*[F.struct(F.lit(i).alias("kind"), x.cast("long").alias("place")) for i, x in enumerate(groups)])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_words: int = 13) -> DataFrame:
    """(doc_id, item_id, windows, item_windows, changed_slots) for each benchmark item in a document.

    Numbers, names and units of both sides become typed placeholders, and equal windows of eight words
    are joined.  An item is contained if windows of at least `least_words` of its words match (of all its
    words, if it is shorter), and each of its slot values stands for one value throughout an occurrence.
    Several occurrences in a document may have different values; the one with the most windows counts, and
    of equal ones the one with the fewest changes.  `changed_slots` counts the values that differ: above 0,
    the question was given new parameters.

    Texts that are NULL or shorter than a window match nothing, on either side.  Items whose windows are
    nearly all slots are ignored.  Repeated rows give one result; other columns are ignored.
    """
    literal = F.size(F.filter("item_words", lambda word: ~_is_slot(word))) >= LEAST_LITERAL
    items = _windows(_coded(benchmark.select("item_id", "text").distinct()), "item_id", "item_words").where(literal)
    sizes = items.groupBy("item_id").agg(F.count_distinct("window").alias("item_windows"))

    coded = _coded(docs.where("doc_id is not null").select("doc_id", "text")).withColumn("bitmap", _bitmap(items))

    def may_match(at: Column) -> Column:
        bit = F.pmod(_window_hash(F.col("codes"), at), F.lit(BITMAP_BITS))
        word = F.get("bitmap", F.shiftright(bit, 6).cast("int"))
        return F.getbit(word, F.pmod(bit, F.lit(64))) == 1

    found = _windows(coded.withColumn("at", F.filter("at", may_match)), "doc_id", "doc_words")
    offset = F.col("at") - F.col("item_at")
    matches = found.join(items.withColumnRenamed("at", "item_at"), "window")
    placed = matches.withColumn("place", F.explode(_occurrences(offset)))
    slots = F.filter(
        F.zip_with("item_words", "doc_words", lambda item, doc: F.struct(item.alias("item"), doc.alias("doc"))),
        lambda pair: _is_slot(pair["item"]),
    )
    pairs = placed.groupBy("doc_id", "item_id", "place").agg(
        F.count_distinct("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots")
    )
    needed = F.least(F.col("item_windows"), F.lit(max(1, least_words - WINDOW + 1)))
    consistent = F.size("slots") == F.size(F.array_distinct("slots.item"))
    changed = F.size(F.filter("slots", lambda pair: pair["item"] != pair["doc"]))
    contained = pairs.join(sizes, "item_id").where((F.col("windows") >= needed) & consistent)
    best = F.min(F.struct((-F.col("windows")).alias("less"), changed.alias("changed"))).alias("best")
    windows, changes = (-F.col("best.less")).alias("windows"), F.col("best.changed").alias("changed_slots")
    found_items = contained.groupBy("doc_id", "item_id", "item_windows").agg(best)
    return found_items.select("doc_id", "item_id", windows, "item_windows", changes)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 13) -> DataFrame:
    """The documents that contain no benchmark item; all their columns stay."""
    return docs.join(contaminated_documents(docs, benchmark, least_words).select("doc_id").distinct(), "doc_id", "left_anti")
