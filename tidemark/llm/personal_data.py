"""Finding personal data: fixed patterns first, then the contexts they stand in.

E-mail addresses, IP addresses, card numbers and phone numbers have a form of their
own.  Other identifiers do not, but stand behind the same words ("account ...").  So
the found entities serve as seeds: words that mostly introduce seeds become patterns,
what those patterns introduce counts as found, and its other occurrences lend their
weight to further patterns.  Access keys and tokens are seeds too, by the length and
letters of common digests.  That form alone proves nothing, so a key counts as found
only behind a word that introduces keys.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus, written

# Possessive repeats and the conditions on where a match may start keep every search
# linear in the text; they match exactly what the plain patterns would:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)                 parts up to 255
#   card   [0-9]([\x20-]?[0-9])+                                13 to 19 digits with a right check digit
#   phone  \+[0-9][\x20().0-9-]+[0-9]                           9 to 15 digits
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}+(?![\x20().-]*+[0-9])",
}
# Any other identifier: 5 to 64 letters, digits, dashes and underscores with a digit among them.
OTHER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{5,64}+(?![A-Za-z0-9_-])"
# The form of access keys, which checksums share: a digest of 32, 40 or 64 hexadecimal digits.
KEY, KEY_FORM = "key", r"^(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})$"
# A character without which a kind cannot occur.
NEEDS = {"email": "@", "phone": "+", "ip": "."}

ROUNDS = 3
# A word is a pattern for a kind when it introduces at least so many different values,
# and at least this share of their weight is of the kind.
MIN_VALUES = 5
MIN_CONFIDENCE = 0.8
# Characters before an entity in which its introducing word is looked for.
REACH = 40


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with the length of the text before each and the word that introduces it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def described(value, gap):
        word = F.regexp_extract(F.right(gap, F.lit(REACH)), r"(?<!\p{L})(\p{L}++)[^\p{L}]*+$", 1)
        return F.struct(F.length(gap).alias("gap"), value.alias("value"), F.lower(word).alias("word"))

    # there is one gap more than matches; the text after the last match is of no use
    return F.filter(F.zip_with(found, gaps, described), lambda m: m["value"].isNotNull())


def valid(kind: Column, value: Column) -> Column:
    """The conditions on a match that its pattern does not state."""
    part = lambda p: F.ltrim(p, F.lit("0"))
    in_range = F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    return F.when(kind == "ip", in_range).when(kind == "card", F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))).otherwise(True)


def entities(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the rows, and list every match: ``row, kind, start, end, value, word``.

    ``kind`` is null for identifiers without a form of their own that touch no other entity.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [F.when(F.contains(text, F.lit(NEEDS[k])), matches(text, p)).otherwise(matches(F.lit(""), p)) if k in NEEDS else matches(text, p)
               for k, p in (KINDS | {"other": OTHER}).items()]
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[c.alias(k) for k, c in zip([*KINDS, "other"], columns)]), "matches")
    each = None
    for kind in [*KINDS, "other"]:
        part = rows.select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("at", "m")).select("row", "kind", "at", "m.*")
        each = part if each is None else each.union(part)
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn("start", F.col("end") - F.length("value"))
    placed = placed.where(valid(F.col("kind"), F.col("value"))).select("row", "kind", "start", "end", "value", "word")
    # other identifiers that overlap an entity are parts of it
    fixed = F.col("kind") != "other"
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max(F.when(fixed, F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(fixed, F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    placed = placed.withColumn("free", free).where(fixed | F.col("free")).drop("free")
    return rows.select("row", "doc_id"), written(placed.withColumn("kind", F.when(fixed, F.col("kind"))), "entities")


def learned_words(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Words that introduce one kind of entity, with their confidence: ``word, kind, confidence``.

    Words and values form a graph.  Seeds weigh 1 for their kind; every round weighs
    the words by their values and then the other values by their best word.
    """
    seed = F.coalesce("kind", F.when(F.col("value").rlike(KEY_FORM), F.lit(KEY)))
    links = written(found.where("word != ''").groupBy("word", F.lower("value").alias("value")).agg(F.min(seed).alias("seed")), "contexts")
    words = None
    for _ in range(rounds):
        if words is None:
            weighed = links.select("word", F.col("seed").alias("kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0).alias("weight"))
        else:
            best = links.where("seed IS NULL").join(words, "word").groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best"))
            weighed = links.join(best, "value", "left").select(
                "word", F.coalesce("seed", "best.kind").alias("kind"),
                F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("weight"))
        kinds = weighed.groupBy("word", "kind").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        totals = kinds.groupBy("word").agg(F.sum("n").alias("n"), F.max(F.struct("weight", "kind")).alias("top"))
        confidence = F.col("top.weight") / F.col("n")
        words = written(totals.where((F.col("n") >= MIN_VALUES) & (confidence >= MIN_CONFIDENCE)).select(
            "word", F.col("top.kind").alias("kind"), confidence.alias("confidence")), "patterns")
    return words


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's entities: ``doc_id`` and ``spans``, an array of ``kind, start, end, value, seed``.

    Positions count characters, the end is exclusive.  Spans are in the order of
    ``KINDS``, keys last, then of the text.  ``seed`` is true for entities of fixed form.  Null
    and empty texts have no spans.
    """
    rows, found = entities(docs)
    learned = found.where("kind IS NULL").drop("kind").join(learned_words(found).select("word", "kind"), "word")
    every = found.where("kind IS NOT NULL").withColumn("seed", F.lit(True)).unionByName(learned.withColumn("seed", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, [*KINDS, KEY])), F.col("kind"))
    spans = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "value", "seed"))).alias("spans"))
    joined = rows.join(spans, "row", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, all places, and a digest of the places of fixed-form entities."""
    spans = F.col("spans")
    seeds = F.filter(spans, lambda s: s["seed"])
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    learned = F.size(F.filter(spans, lambda s: ~s["seed"])).cast("long").alias("n_learned")
    return personal_data(read_corpus(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(places(seeds).cast("binary"), 256).alias("base_sha256"), places(spans).alias("spans"), learned)
